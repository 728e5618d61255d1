"""License statements in texts, found by ordered signature rules in plain Spark expressions.

A text is reduced to its lower-case words. A rule names a license, a keyword and
a pattern over words; it runs only on texts that hold its keyword. Detections
that lie inside a longer one are dropped, and of equal stretches the rule that
comes first wins, so ``gnu lesser general public license`` isn't also reported
as the general public license.

Rules come from the names in ``LICENSES``, each in all ways of ``FORMS``, from
the surest to the vaguest. The short names in ``IDENTIFIERS`` are also common
words or letters, so they count in all ways but the last, which is a name alone.
``TEXTS`` are sentences of licenses and addresses, which count as they stand.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.tables import table

# How a license is stated: words around its name, and how sure a match is.
FORMS = (
    ("spdx license identifier {}", 1.0),
    # A further license of the same SPDX expression.
    ("(?<=spdx license identifier .{{1,80}} )(?:or|and) {}", 1.0),
    ("(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?{}", 0.95),
    ("(?:licenses|licences|licence|license|legalcode) {}", 0.8),
    ("{}", 0.6),
)

# What stands between a license's name and its number, as in "version 2", "v2" or the notice that the GNU licenses ask for.
VERSION = "(?: as published by the free software foundation(?: either)?)?(?: version| v)? v?"

# Label, keyword and name of each license. Names are patterns over lower-case words; the keyword is a word of every match.
LICENSES = (
    ("mit", "mit", "mit(?: license| licence)"),
    ("mit-0", "mit", "mit (?:no attribution|0)"),
    ("apache-1.1", "apache", "apache (?:software )?(?:license |licence )?(?:version )?1 1"),
    ("apache-2", "apache", "apache (?:software )?(?:license |licence )?(?:version |v)?2(?: 0)?"),
    ("agpl-3", "affero", f"(?:gnu )?affero general public licen[sc]e{VERSION}3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e"),
    ("agpl-3", "agpl", "agpl (?:version )?v?3(?: 0)?(?: only| or later)?"),
    ("agpl", "agpl", "agpl"),
    ("agpl-3", "agplv3", "agplv3(?: only| or later)?"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser general public licen[sc]e{VERSION}2(?: 1)?"),
    ("lgpl-3", "lesser", f"(?:gnu )?lesser general public licen[sc]e{VERSION}3(?: 0)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl-2", "library", f"(?:gnu )?library general public licen[sc]e(?:{VERSION}2(?: 0)?)?"),
    ("lgpl-2.1", "lgpl", "lgpl (?:version )?v?2 1(?: only| or later)?"),
    ("lgpl-2", "lgpl", "lgpl (?:version )?v?2(?: 0)?(?: only| or later)?"),
    ("lgpl-3", "lgpl", "lgpl (?:version )?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lgpl", "lgpl"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1(?: only| or later)?"),
    ("lgpl-2", "lgplv2", "lgplv2(?: only| or later)?"),
    ("lgpl-3", "lgplv3", "lgplv3(?: only| or later)?"),
    ("gpl-2", "general", f"(?:gnu )?general public licen[sc]e{VERSION}2(?: 0)?"),
    ("gpl-3", "general", f"(?:gnu )?general public licen[sc]e{VERSION}3(?: 0)?"),
    ("gpl", "general", "(?:gnu )?general public licen[sc]e"),
    ("gpl-2", "gpl", "gpl (?:version )?(?:v)?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl", "gpl (?:version )?(?:v)?3(?: 0)?(?: only| or later)?"),
    ("gpl", "gpl", "gpl"),
    ("gpl-2", "gplv2", "gplv2(?: only| or later)?"),
    ("gpl-3", "gplv3", "gplv3(?: only| or later)?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[sc]e"),
    ("bsd-2", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)(?: licen[sc]e)?"),
    ("bsd-3", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: licen[sc]e)?"),
    ("bsd-4", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[sc]e)?"),
    ("bsd", "bsd", "bsd licen[sc]e"),
    ("0bsd", "0bsd", "0bsd(?: licen[sc]e)?"),
    ("isc", "isc", "isc licen[sc]e"),
    ("mpl-1.1", "mozilla", f"mozilla public licen[sc]e{VERSION}1(?: 1)?"),
    ("mpl-2", "mozilla", f"mozilla public licen[sc]e{VERSION}2(?: 0)?"),
    ("mpl-2", "mpl", "mpl (?:v)?2(?: 0)?"),
    ("epl-1", "eclipse", f"eclipse public licen[sc]e{VERSION}1(?: 0)?"),
    ("epl-2", "eclipse", f"eclipse public licen[sc]e{VERSION}2(?: 0)?"),
    ("edl-1", "eclipse", "eclipse distribution licen[sc]e"),
    ("cddl-1", "distribution", f"common development and distribution licen[sc]e(?:{VERSION}1 0)?"),
    ("cpl-1", "common", f"common public licen[sc]e(?:{VERSION}1 0)?"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e"),
    ("artistic-1", "artistic", f"artistic licen[sc]e{VERSION}1(?: 0)?"),
    ("artistic-2", "artistic", f"artistic licen[sc]e{VERSION}2(?: 0)?"),
    ("boost-1", "boost", f"boost software licen[sc]e(?:{VERSION}1 0)?"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("postgresql", "postgresql", "postgresql licen[sc]e"),
    ("python-2", "python", f"python software foundation licen[sc]e(?:{VERSION}2)?"),
    ("php-3", "php", f"php licen[sc]e(?:{VERSION}3(?: 0[01]?)?)?"),
    ("ruby", "ruby", "ruby licen[sc]e"),
    ("openssl", "openssl", "openssl licen[sc]e"),
    ("ofl-1.1", "font", f"(?:sil )?open font licen[sc]e(?:{VERSION}1 1)?"),
    ("eupl-1.2", "european", f"european union public licen[sc]e(?:{VERSION}1 2)?"),
    ("cecill", "cecill", "cecill(?: b| c)?(?: licen[sc]e)?"),
    ("odbl", "odbl", "odbl(?: 1 0)?"),
    ("odbl", "database", "open (?:data commons open )?database licen[sc]e"),
    ("odc-by", "commons", "open data commons attribution licen[sc]e"),
    ("pddl", "commons", "open data commons public domain dedication"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc", "cc by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc-by", "creative", "creative commons attribution"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
)

# The same for names that only count where a license is announced. German "mit" means "with", often before an article.
IDENTIFIERS = (
    ("mit", "mit", "mit(?! (?:de[mnr]|eine[mnr]?|0|no attribution) )"),
    ("bsd", "bsd", "bsd"),
    ("isc", "isc", "isc"),
    ("mpl-1.1", "mpl", "mpl v?1 1"),
    ("epl-1", "epl", "epl v?1(?: 0)?"),
    ("epl-2", "epl", "epl v?2(?: 0)?"),
    ("edl-1", "edl", "edl v?1(?: 0)?"),
    ("cddl-1", "cddl", "cddl(?: v?1 0)?"),
    ("cpl-1", "cpl", "cpl(?: v?1 0)?"),
    ("ms-pl", "ms", "ms pl"),
    ("ms-rl", "ms", "ms rl"),
    ("artistic-1", "artistic", "artistic 1(?: 0)?"),
    ("artistic-2", "artistic", "artistic 2(?: 0)?"),
    ("boost-1", "bsl", "bsl 1 0"),
    ("zlib", "zlib", "zlib"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2", "python", "python 2(?: 0)?"),
    ("python-2", "psf", "psf(?: 2 0)?"),
    ("php-3", "php", "php 3 0[01]?"),
    ("ruby", "ruby", "ruby"),
    ("openssl", "openssl", "openssl"),
    ("ofl-1.1", "ofl", "ofl(?: 1 1)?"),
    ("eupl-1.2", "eupl", "eupl(?: v?1 2)?"),
    ("gfdl", "gfdl", "gfdl(?: v?1 [1-3])?"),
    ("odc-by", "odc", "odc by(?: 1 0)?"),
    ("pddl", "pddl", "pddl(?: 1 0)?"),
)
# Sentences and addresses that state a license without its name, from the licenses' own texts and notices.
BSD = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
ISC = "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
TEXTS = (
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("boost-1", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("isc", "hereby", f"{ISC} provided that the above copyright notice"),
    ("0bsd", "hereby", f"{ISC}(?! provided )"),
    ("bsd-4", "redistribution", f"{BSD}(?= .{{1,3000}} all advertising materials mentioning features )"),
    ("bsd-3", "redistribution", f"{BSD}(?= .{{1,3000}} neither the names? of )"),
    ("bsd-2", "redistribution", f"{BSD}(?= .{{1,3000}} this software is provided by )"),
    ("bsd", "redistribution", BSD),
    ("zlib", "authors", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("beerware", "beerware", "the beerware licen[sc]e"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mpl-2", "mozilla", "mozilla org mpl 2 0"),
    ("mit", "opensource", "opensource org licen[sc]es? mit"),
    ("bsd-2", "opensource", "opensource org licen[sc]es? bsd 2 clause"),
    ("bsd-3", "opensource", "opensource org licen[sc]es? bsd 3 clause"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    *((f"cc-{terms.replace(' ', '-')}", "creativecommons", f"creativecommons org licenses {terms}(?: [1-4] [05])?")
      for terms in ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")),
)

# What stands before an identifier that counts.
ANNOUNCED = "(?:identifier|under|the|of|or|and|licenses|licences|licence|license|legalcode)"

# Phrases that are always counted, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def pattern(words: str) -> str:
    """A readable pattern over words, where a blank stands between two, for texts in the spacing of ``word_text``."""
    optional = "\0"
    return f" {words.replace(' ?', optional).replace(' ', '  ').replace(optional, '(?:  )?')} "


def signatures() -> list[tuple[str, str, str, list[tuple[int, float, str]]]]:
    """(label, keyword, name's pattern, rules) of each license; a rule is (rank, sureness, pattern), low ranks winning ties."""
    known = [(*of, f"(?:{of[2]})", FORMS) for of in LICENSES] + [(*of, f"{ANNOUNCED} (?:{of[2]})", FORMS[:-1]) for of in IDENTIFIERS]
    known += [(*of, f"(?:{of[2]})", (("{}", 0.95),)) for of in TEXTS]
    return [
        (label, f" {keyword} ", pattern(place),
         [(form * len(known) + i, sure, pattern(text.format(f"(?:{name})"))) for form, (text, sure) in enumerate(forms)])
        for i, (label, keyword, name, place, forms) in enumerate(known)]


def mentions(words: Column) -> Column:
    """Whether a text holds any license's keyword, in any case; keywords are told apart by their first letter first."""
    keywords = sorted({keyword for _, keyword, _ in LICENSES + IDENTIFIERS + TEXTS})
    branches = [f"{first}(?:{'|'.join(k[1:] for k in group)})" for first, group in groupby(keywords, lambda k: k[0])]
    return words.rlike(f" (?i:{'|'.join(branches)}) ")


def word_text(text: Column) -> Column:
    """The words of a text, each between two blanks of its own; '' without words.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII.
    """
    spaced = F.regexp_replace(F.concat(F.lit("."), F.coalesce(text.cast("string"), F.lit("")), F.lit(".")), BETWEEN_WORDS, "  ")
    return F.substring(spaced, 2, 2**31 - 1)


def word_count(words: Column) -> Column:
    """Number of words in a stretch of ``word_text``."""
    return F.floor((F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))) / 2).cast("long")


def detections(words: Column) -> Column:
    """All matches of all rules as an array of (first, last, rank, label, sure), counted in words, the end excluded."""
    known = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(name).alias("name"), F.array(*[
            F.struct(F.lit(label).alias("label"), F.lit(rank).alias("rank"), F.lit(sure).alias("sure"), F.lit(p).alias("pattern"))
            for rank, sure, p in rules]).alias("rules"))
        for label, keyword, name, rules in signatures()])

    def of_rule(rule: Column) -> Column:
        parts = F.arrays_zip(F.split(words, rule.pattern, -1).alias("gap"), F.regexp_extract_all(words, rule.pattern, F.lit(0)).alias("hit"))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.expr(
            "cast(array() as array<struct<first: bigint, last: bigint, rank: int, label: string, sure: double>>)").alias("found"))

        def step(state: Column, part: Column) -> Column:
            first = state.at + word_count(part["gap"])
            last = first + word_count(part["hit"])
            hit = F.struct(first.alias("first"), last.alias("last"), rule["rank"].alias("rank"), rule.label.alias("label"),
                           rule.sure.alias("sure"))
            return F.when(part["hit"].isNull(), state).otherwise(
                F.struct(last.alias("at"), F.array_append(state.found, hit).alias("found")))

        return F.aggregate(parts, start, step, lambda state: state.found)

    # Every rule of a license needs its keyword and its name, so both are looked for first.
    named = F.filter(known, lambda k: F.contains(words, k.keyword) & F.rlike(words, k["name"]))
    return F.flatten(F.transform(F.flatten(F.transform(named, lambda k: k.rules)), of_rule))


def outermost(found: Column) -> Column:
    """Detections that lie in no other: by start, longest first, each must reach further than all before it."""
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(
        d["first"].alias("first"), (-d["last"]).alias("back"), d["rank"].alias("rank"), d.label.alias("label"), d.sure.alias("sure"))))
    start = F.struct(F.lit(0).cast("long").alias("reach"), F.expr("cast(array() as array<struct<label: string, sure: double>>)").alias("kept"))
    return F.aggregate(
        ordered, start,
        lambda s, d: F.when(-d["back"] <= s.reach, s).otherwise(F.struct(
            (-d["back"]).alias("reach"), F.array_append(s.kept, F.struct(d.label.alias("label"), d.sure.alias("sure"))).alias("kept"))),
        lambda s: s.kept)


def scan_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License statements of every row of ``docs``.

    Returns doc_id, n_words, n_base (places where a phrase of ``PHRASES``
    stands), first_word and last_word (word numbers, from 0, of the first and
    last such place, else null), base_labels and labels (sorted, comma-joined;
    the latter with the rules' detections) and score (of the surest statement, 0
    without any). A null text counts as empty. Repeated rows are each scanned.
    """
    read = docs.select(F.col(id_column).cast("long").alias("doc_id"), word_text(F.col(text_column)).alias("words"))
    # Only texts that mention a keyword are looked at any further.
    read = read.select("doc_id", word_count(F.col("words")).alias("n_words"),
                       F.when(mentions(F.col("words")), F.translate("words", UPPER, LOWER)).alias("words"))
    words = F.col("words")
    base = {label: f" {phrase.replace(' ', '  ')} " for phrase, label in PHRASES.items()}
    places, first, last = [], [], []
    for phrase in base.values():
        there = F.contains(words, F.lit(phrase))
        places.append(((F.octet_length(words) - F.octet_length(F.replace(words, F.lit(phrase), F.lit("")))) / len(phrase)).cast("long"))
        first.append(F.when(there, word_count(F.substring_index(words, phrase, 1))))
        last.append(F.when(there, F.col("n_words") - word_count(F.substring_index(words, phrase, -1)) - len(phrase.split())))
    base_labels = F.array_compact(F.array(*[F.when(F.contains(words, F.lit(p)), F.lit(label)) for label, p in base.items()]))
    found = read.select(
        "doc_id", "n_words", F.coalesce(sum(places[1:], places[0]), F.lit(0).cast("long")).alias("n_base"),
        F.least(*first).alias("first_word"), F.greatest(*last).alias("last_word"), base_labels.alias("base"),
        F.when(words.isNotNull(), outermost(detections(words))).alias("kept"))
    none = F.expr("cast(array() as array<string>)")
    own = F.coalesce(F.transform("kept", lambda k: k.label), none)
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", listed(F.col("base")).alias("base_labels"),
        listed(F.concat("base", own)).alias("labels"),
        F.greatest(F.when(F.col("n_base") > 0, F.lit(FORMS[2][1])).otherwise(F.lit(0.0)),
                   F.coalesce(F.array_max(F.transform("kept", lambda k: k.sure)), F.lit(0.0))).alias("score"))


def documents_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in every text of the ``documents`` table."""
    return scan_documents(table(spark, folder, "documents"))
