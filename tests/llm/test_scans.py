import os
import random
import re
from collections import Counter
from pathlib import Path

from tokenizers import Tokenizer

from gridmill.llm import adaptive_quality, license_scan, personal_data, token_counts
from tests.llm.rows import ODD, corpus

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _personal(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in match[0].split(".") if kind == "ip"),
                    "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits or "1"), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((match.start(), match.end(), kind))
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_personal_data_equals_plain_patterns():
    chance = random.Random(1)
    for _ in range(20_000):
        # Made-up strings of the characters that addresses and numbers consist of.
        text = "".join(chance.choices("0123456789012 .-@+(a%é\n", k=chance.randint(0, 40)))
        assert [s for s in personal_data.find(text) if s[2] in PATTERNS] == _personal(text), text


def test_personal_data_is_masked_and_the_rest_kept(spark):
    # Made-up personal data.
    rows = [(10, "é mail a.b@example.com or +1 (555) 010-9999, see http://example.com/x."), (11, "IBAN DE00 1234 5678 9012"), *ODD]
    docs = corpus(spark, rows)
    masked = personal_data.mask_documents(docs)
    assert masked.columns == docs.columns
    texts = Counter((r.doc_id, r.text) for r in masked.collect())
    assert texts == Counter([(10, "é mail <email> or <phone>, see <url>."), (11, "IBAN <account>"), *ODD])
    found = {r.doc_id: r for r in personal_data.scan_documents(docs).collect()}
    assert found[10].spans == "email:7:22,phone:26:43,url:49:69" and found[1].spans == "" and found[10].n_phone == 1


def test_account_numbers_are_found_whole():
    # Made-up texts; the IBANs are the examples printed in their countries' descriptions, or have wrong check digits.
    for before, account, after in [
            ("IBAN ", "GB82 WEST 1234 5698 7654 32", ""), ("IBAN: ", "NL91 ABNA 0417 1643 00", " 250 EUR"),
            ("iban ", "IE29AIBK93115212345678", ", thanks"), ("IBAN ", "DE89 3704 0044 0532 0130 00", " 17 18 19 20 21 22 23 24 25"),
            ("IBAN ", "GB83 WEST 1234 5698 7654 32", " is mistyped"),
            ("account number ", "12345678 1000 2000 3000 4000 5000 6000", " 7000 8000 9000"), ("passport no ", "AB 1234567", " and so on")]:
        spans = [s for s in personal_data.find(before + account + after) if s[2] == "account"]
        assert spans == [(len(before), len(before + account), "account")], account
    for text in ("IBAN 1234 PLUS more", "account number " + "1" * 35, "IBAN", "IBAN GB82 WEST", "IBAN NL"):
        assert "account" not in {s[2] for s in personal_data.find(text)}, text


def _measured(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_adaptive_rules_count_exactly_and_keep_the_usual(spark):
    chance = random.Random(3)
    prose = lambda: " ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 8))) for _ in range(80))
    rows = [(i, prose()) for i in range(10, 60)] + [(60, " ".join(w + "###" for w in prose().split())), (61, "a b c\na b c\n" * 30), *ODD]
    got = adaptive_quality.judge_documents(corpus(spark, rows)).collect()
    assert Counter((r.doc_id, *r[1:6]) for r in got) == Counter((i, *_measured(t)) for i, t in rows)
    assert {r.doc_id for r in got if r.kept} == set(range(10, 60))
    assert adaptive_quality.judge_documents(corpus(spark, [])).count() == 0


def test_limits_follow_each_group(spark):
    chance = random.Random(8)
    prose = lambda signs: " ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 8))) + "#" * (chance.random() < signs) for _ in range(100))
    # Made-up sources: one whose texts are full of symbols, one without any but for three texts, a small one.
    texts = [(i, prose(chance.uniform(0.2, 0.6)), "en", "code") for i in range(300)]
    texts += [(i, prose(0.4 if i in (310, 320, 330) else 0), "en", "news") for i in range(300, 600)]
    texts += [(i, prose(0), None, None) for i in range(600, 604)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in adaptive_quality.judge_documents(docs).collect() if not r.kept} == {310, 320, 330}


def test_token_counts_equal_the_tokenizer(spark):
    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    known, own = Tokenizer.from_file(str(path)), token_counts.PieceCounter(path.read_text(encoding="utf-8"))
    chance = random.Random(2)
    bits = ["the", "ing", " ", "  ", "\n", "'s", "aaaaa", "é", "日本", "<|endoftext|>", "123", "!!", "　", "\xa0", "\x00", "🎉", "er", "th"]
    for _ in range(5_000):
        text = "".join(chance.choices(bits, k=chance.randint(0, 15)))
        assert own.text(text) == len(known.encode(text, add_special_tokens=False).ids), text
    got = token_counts.count_tokens(corpus(spark, ODD), str(path)).collect()
    want = Counter((i, len((t or "").encode()), len(known.encode(t or "", add_special_tokens=False).ids)) for i, t in ODD)
    assert Counter(tuple(r)[:3] for r in got) == want and {r.doc_id for r in got if r.over_limit} == {6}


def test_licenses(spark):
    rows = [(10, "cc by nc CC-BY-NC"), (11, "x Released under the MIT license"), (12, "GNU Lesser General Public License v3"),
            (13, "SPDX-License-Identifier: GPL-3.0-or-later"), (14, "the permit, a mit commit"), *ODD]
    got = {r.doc_id: r for r in license_scan.scan_documents(corpus(spark, rows)).collect()}
    assert (got[10].n_base, got[10].first_word, got[10].last_word, got[10].labels) == (2, 0, 3, "cc-by-nc")
    assert (got[11].first_word, got[11].base_labels) == (2, "mit")
    # The longer name holds the shorter one, which is not reported.
    assert got[12].labels == "lgpl" or got[12].labels == "lgpl-3"
    assert (got[13].labels, got[13].score) == ("gpl-3", 1.0)
    assert [(got[i].labels, got[i].n_base, got[i].score) for i in (14, 1, 2)] == [("", 0, 0.0)] * 3
    assert (got[1].n_words, got[5].n_words, got[6].n_words) == (0, 2, 40_000)


STATEMENTS = {
    "mit": "SPDX-License-Identifier: MIT|License: MIT|Licensed under MIT|Released under the MIT License.", "mit-0": "SPDX-License-Identifier: MIT-0",
    "apache-1.1": "SPDX-License-Identifier: Apache-1.1", "apache-2": "Licensed under the Apache License, Version 2.0|License: Apache-2.0",
    "agpl-3": "AGPLv3|SPDX-License-Identifier: AGPL-3.0-only|GNU Affero General Public License v3.0", "agpl": "GNU Affero General Public License",
    "lgpl-2": "SPDX-License-Identifier: LGPL-2.0-only|GNU Library General Public License", "lgpl-2.1": "LGPL-2.1-or-later|LGPLv2.1+",
    "lgpl-3": "LGPLv3|GNU Lesser General Public License v3", "lgpl": "Licensed under the LGPL",
    "gpl-2": "GPLv2|License: GPL-2.0|the GNU General Public License as published by the Free Software Foundation; version 2",
    "gpl-3": "GPLv3+|the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License",
    "gpl": "Distributed under the terms of the GPL", "gfdl": "SPDX-License-Identifier: GFDL-1.3|GNU Free Documentation License",
    "bsd-2": "License: BSD-2-Clause", "bsd-3": "SPDX-License-Identifier: BSD-3-Clause|3-Clause BSD License", "bsd-4": "License: BSD-4-Clause",
    "bsd": "License: BSD|BSD license", "0bsd": "SPDX-License-Identifier: 0BSD", "isc": "SPDX-License-Identifier: ISC|the ISC License",
    "mpl-1.1": "SPDX-License-Identifier: MPL-1.1", "mpl-2": "Mozilla Public License, v. 2.0|License: MPL-2.0",
    "epl-1": "SPDX-License-Identifier: EPL-1.0|Eclipse Public License v1.0", "epl-2": "SPDX-License-Identifier: EPL-2.0|Eclipse Public License v2.0",
    "edl-1": "Eclipse Distribution License v1.0", "cddl-1": "License: CDDL-1.0", "cpl-1": "License: CPL-1.0", "ms-pl": "License: MS-PL",
    "ms-rl": "License: MS-RL", "artistic-1": "License: Artistic-1.0", "artistic-2": "SPDX-License-Identifier: Artistic-2.0|Artistic License 2.0",
    "boost-1": "SPDX-License-Identifier: BSL-1.0|Boost Software License, Version 1.0", "zlib": "SPDX-License-Identifier: Zlib|zlib License",
    "unlicense": "SPDX-License-Identifier: Unlicense", "wtfpl": "License: WTFPL", "postgresql": "License: PostgreSQL",
    "python-2": "SPDX-License-Identifier: Python-2.0|License: PSF-2.0", "php-3": "SPDX-License-Identifier: PHP-3.01|PHP License v3.01",
    "ruby": "SPDX-License-Identifier: Ruby", "openssl": "SPDX-License-Identifier: OpenSSL", "ofl-1.1": "SIL Open Font License, Version 1.1|License: OFL-1.1",
    "eupl-1.2": "Licensed under the EUPL-1.2", "cecill": "License: CECILL-B", "odbl": "SPDX-License-Identifier: ODbL-1.0|Open Database License",
    "odc-by": "License: ODC-By-1.0", "pddl": "License: PDDL-1.0", "cc0": "SPDX-License-Identifier: CC0-1.0", "cc-by": "CC BY 4.0",
    "cc-by-sa": "Creative Commons Attribution-ShareAlike 4.0", "cc-by-nd": "License: CC-BY-ND-4.0", "cc-by-nc-sa": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    "public-domain": "released into the public domain", "all-rights-reserved": "All rights reserved.",
    "apache-2,mit": "SPDX-License-Identifier: Apache-2.0 OR MIT|SPDX-License-Identifier: MIT OR Apache-2.0",
    "": "Eine License mit der Option|a mit commit|zlib and python 2 under openssl|the isc",
}


# The sentences by which license texts and file notices are known.
BSD = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice. """
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
LICENSE_TEXTS = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\n// of this software and associated documentation files (the \"Software\"), to deal"),
    ("isc", ISC + ", provided that the above copyright notice and this permission notice appear in all copies."), ("0bsd", ISC + "."),
    ("bsd", BSD), ("bsd-2", BSD + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR"),
    ("bsd-3", BSD + "Neither the name of the owner may be used. THIS SOFTWARE IS PROVIDED BY THE AUTHOR"),
    ("apache-2", "You may obtain a copy at http://www.apache.org/licenses/LICENSE-2.0"), ("cc-by-nc-sa", "https://creativecommons.org/licenses/by-nc-sa/4.0/"),
    ("cc-by", "see creativecommons.org/licenses/by/3.0"), ("cc0", "https://creativecommons.org/publicdomain/zero/1.0/"),
    ("unlicense", "This is free and unencumbered software released into the public domain."), ("", "permission is hereby granted to enter; all persons"),
]


def test_license_texts_are_known_without_a_name(spark):
    got = license_scan.scan_documents(corpus(spark, list(enumerate(text for _, text in LICENSE_TEXTS)))).collect()
    assert {r.doc_id: r.labels for r in got} == {i: label for i, (label, _) in enumerate(LICENSE_TEXTS)}


def test_each_license_is_found_as_it_is_stated(spark):
    rows = [(labels, text) for labels, texts in STATEMENTS.items() for text in texts.split("|")]
    got = license_scan.scan_documents(corpus(spark, [(i, f"# x\n# {text}\n\nimport y") for i, (_, text) in enumerate(rows)])).collect()
    wrong = {rows[r.doc_id][1]: r.labels for r in got if r.labels != rows[r.doc_id][0]}
    assert not wrong and len(got) == len(rows)
