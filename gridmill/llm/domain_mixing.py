"""Rates that bring a corpus to target weights of its domains, with soft membership.

A document need not belong to one domain: a classifier learned from labelled
documents gives each text a chance of every domain, by its letters and by the
words that are typical of a domain. Each document then gets a
rate, how often it is to be read, at least 0, such that the expected number of
tokens of every domain meets its target. The rates solve a least-squares problem
over the domains' relative errors by projected gradient steps. A step needs one
number per domain from the whole corpus, so Spark sums over all documents and the
driver only keeps the history of errors; any document's rate follows from its
chances and that history. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.tables import table
from gridmill.runtime import new_run_folder, write_and_reload

# The classifier learns from about this many documents of each domain, chosen by a hash of the id; from all of a smaller one.
DOMAIN_ROWS = 1_000
# A domain's letter shares start from the common ones, which weigh as much as this many characters of its own.
COMMON_WEIGHT = 1_000.0
# Characters whose frequency tells the domains apart.
MARKERS = 8
# A text speaks for a domain like this many independent characters at most.
TRUST = 60.0
# Words are told apart by this many hash values, and each domain names this many of them as its own.
WORD_HASHES = 1 << 13
DOMAIN_WORDS = 100
# A domain's word shares start from the common ones, which weigh as much as this many words of its own.
COMMON_WORDS = 50.0
# A text speaks for a domain like this many independent words at most.
TRUSTED_WORDS = 20.0
# Chances are kept in steps of 1 / GRID, so that documents fall into few groups of equal chances.
GRID = 100
STEPS = 60
TOLERANCE = 1e-3
# Targets are the domains' own shares raised to this power: below 1 small domains gain.
FLATTENING = 0.5


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def constant(numbers: Iterable[float], kind: str) -> Column:
    """An array as a single constant of the plan, not one expression for each number."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(f"array<{kind}>")


def add_up(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def word_hashes(text: Column) -> Column:
    """Hash below ``WORD_HASHES`` of every lower-cased word, a run of letters."""
    words = F.split(F.lower(text), r"[^\p{L}\p{M}]+")
    return F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(WORD_HASHES)).cast("int"))


@dataclass(frozen=True)
class DomainModel:
    """Log chances per domain: of the domain itself, of each marker, of all other characters, and of each telling word.

    ``places`` gives the place of every word hash in the rows of ``words``. Place 0
    is that of all words that tell nothing.
    """

    domains: tuple[str, ...]
    markers: tuple[str, ...]
    prior: tuple[float, ...]
    marker: tuple[tuple[float, ...], ...]
    other: tuple[float, ...]
    places: tuple[int, ...]
    words: tuple[tuple[float, ...], ...]

    def chances(self, text: Column) -> Column:
        """Chance of each domain for a text, as whole steps of 1 / ``GRID`` that add up to 1; the prior for an empty text."""
        text = F.coalesce(text.cast("string"), F.lit(""))
        count = lambda c: (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))) / len(c.encode())
        letters = F.array(F.length(text).cast("double"), *[count(c) for c in self.markers])
        places = constant(self.places, "int")
        words = F.array_remove(F.array_distinct(F.transform(word_hashes(text), lambda word: places[word])), 0)

        def scores(found: Column) -> Column:
            n, words = found["letters"], found["words"]
            by_letters = F.least(n[0], F.lit(TRUST)) / F.greatest(n[0], F.lit(1.0))
            by_words = F.least(F.size(words), F.lit(TRUSTED_WORDS)) / F.greatest(F.size(words), F.lit(1.0))

            def score(prior: float, marker: tuple[float, ...], other: float, word: tuple[float, ...]) -> Column:
                told = constant(word, "double")
                return (F.lit(prior)
                        + by_letters * reduce(Column.__add__, [n[i + 1] * (m - other) for i, m in enumerate(marker)], n[0] * other)
                        + by_words * F.aggregate(words, F.lit(0.0), lambda total, place: total + told[place]))

            return F.array(*map(score, self.prior, self.marker, self.other, self.words))

        def steps(raised: Column) -> Column:
            return bound(add_up(raised), lambda total: F.transform(raised, lambda x: F.round(GRID * x / total)))

        def whole(rounded: Column) -> Column:
            """What rounding gained or lost goes to the likeliest domain."""
            likeliest = F.array_position(rounded, F.array_max(rounded)) - 1
            return bound(F.struct(likeliest.alias("at"), (GRID - add_up(rounded)).alias("rest")), lambda gap: F.transform(
                rounded, lambda x, i: F.when(i == gap["at"], x + gap["rest"]).otherwise(x).cast("int")))

        found = F.struct(letters.alias("letters"), words.alias("words"))
        raised = lambda s: bound(F.array_max(s), lambda most: F.transform(s, lambda x: F.exp(x - most)))
        return bound(bound(bound(bound(found, scores), raised), steps), whole)


def choose_markers(share: np.ndarray, prior: np.ndarray, markers: int) -> list[int]:
    """Columns of ``share`` (domains x letters) that together tell the domains apart best.

    Two domains are mixed up in at most sqrt(prior * prior) * exp(-TRUST / 2 * distance)
    of the texts, where each marker adds the squared difference of its shares'
    roots to the distance. Each choice lowers the sum over all pairs the most, so
    no domain's letters take every place while others are still mixed up.
    """
    roots = np.sqrt(share)
    mixed_up = np.sqrt(np.outer(prior, prior))
    np.fill_diagonal(mixed_up, 0.0)
    left = lambda c: mixed_up * np.exp(-TRUST / 2 * np.subtract.outer(roots[:, c], roots[:, c]) ** 2)
    chosen: list[int] = []
    while len(chosen) < min(markers, share.shape[1]):
        best = min((c for c in range(share.shape[1]) if c not in chosen), key=lambda c: left(c).sum())
        mixed_up = left(best)
        chosen.append(best)
    return chosen


def choose_words(seen: np.ndarray, prior: np.ndarray, domain_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of every word hash, and the log shares of the words with a place, for each domain.

    ``seen`` counts documents (domains x hashes). Each domain names the words that
    speak for it most: common in it, and more so than elsewhere. Place 0 is left for all others.
    """
    own = seen.sum(axis=1, keepdims=True)
    common = (seen / np.maximum(own, 1)).T @ prior
    share = (seen + COMMON_WORDS * common) / (own + COMMON_WORDS)
    with np.errstate(divide="ignore", invalid="ignore"):
        telling = np.where(share > 0, share * np.log(share / common), 0.0)
    named = np.argsort(-telling, axis=1, kind="stable")[:, :domain_words]
    chosen = np.unique(named[np.take_along_axis(telling, named, axis=1) > 0])
    places = np.zeros(seen.shape[1], int)
    places[chosen] = np.arange(1, len(chosen) + 1)
    among = share[:, chosen] / np.maximum(share[:, chosen].sum(axis=1, keepdims=True), 1e-12)
    return places, np.pad(np.log(np.maximum(among, 1e-9)), ((0, 0), (1, 0)))


def learn_domains(docs: DataFrame, domain: str, id_column: str = "doc_id", text_column: str = "text",
                  domain_rows: int = DOMAIN_ROWS, markers: int = MARKERS,
                  domain_words: int = DOMAIN_WORDS) -> DomainModel:
    """Learn from documents whose ``domain`` is known. Without any, all documents form one domain named ''."""
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    labelled = docs.select(F.col(id_column).alias("id"), F.col(domain).cast("string").alias("domain"), F.col(text_column).alias("text")).filter(
        "domain is not null and id is not null")
    found = sorted(labelled.groupBy("domain").agg(F.count("*"), F.min(place)).collect())
    if not found:
        return DomainModel(("",), (), (0.0,), ((),), (0.0,), (0,) * WORD_HASHES, ((0.0,),))
    names = [name for name, _, _ in found]
    prior = np.array([rows for _, rows, _ in found], float)
    prior /= prior.sum()
    # The first place of a domain is always drawn, so that none is without a document.
    drawn = F.map_from_arrays(F.lit(names), F.lit([max(first, (domain_rows << 40) // rows) for _, rows, first in found]))
    sample = labelled.filter(place <= drawn[F.col("domain")])
    letters = sample.select("domain", F.explode(F.split("text", "")).alias("letter"))
    counts = letters.filter("letter <> ''").groupBy("domain", "letter").count().collect()
    alphabet = sorted({letter for _, letter, _ in counts})
    row, column = {name: i for i, name in enumerate(names)}, {letter: i for i, letter in enumerate(alphabet)}
    seen = np.zeros((len(names), len(alphabet)))
    for name, letter, n in counts:
        seen[row[name], column[letter]] = n
    # Shares of each domain sum to 1 over the alphabet; one with little text has nearly the common shares.
    own = seen.sum(axis=1, keepdims=True)
    common = (seen / np.maximum(own, 1)).T @ prior
    common /= common.sum() or 1.0
    share = (seen + COMMON_WEIGHT * common) / (own + COMMON_WEIGHT)
    # Letters too rare to stand in a text's trusted part tell nothing.
    usual = np.flatnonzero(share.max(axis=0, initial=0.0) * TRUST > 0.01)
    chosen = usual[choose_markers(share[:, usual], prior, markers)] if len(usual) else usual
    held = np.zeros((len(names), WORD_HASHES))
    words = sample.select("domain", F.explode(F.array_distinct(word_hashes(F.col("text")))).alias("word"))
    for name, word, n in words.groupBy("domain", "word").count().collect():
        held[row[name], word] = n
    places, told = choose_words(held, prior, domain_words)
    log = lambda x: np.log(np.maximum(x, 1e-6)).tolist()
    return DomainModel(
        tuple(names), tuple(alphabet[c] for c in chosen), tuple(log(prior)), tuple(tuple(log(of[chosen])) for of in share),
        tuple(log(1 - share[:, chosen].sum(axis=1))), tuple(places.tolist()), tuple(map(tuple, told.tolist())))


def tokens(text: Column) -> Column:
    """Words of a text, as blanks and line breaks part them; 0 for a null or empty one."""
    without = lambda c: F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))
    return F.when(F.octet_length(text) > 0, 1 + without(" ") + without("\n")).otherwise(0).cast("long")


def rate(chances: Column, history: list[list[float]]) -> Column:
    """A document's rate after all steps of ``history``: from 1, each step takes off the errors of its domains, down to 0."""
    steps = F.lit(history) if history else F.expr("cast(array() as array<array<double>>)")

    def step(now: Column, errors: Column) -> Column:
        moved = F.aggregate(F.zip_with(chances, errors, lambda p, e: p * e / GRID), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), now - moved)

    return F.aggregate(steps, F.lit(1.0), step)


def fit_rates(measured: DataFrame, domains: tuple[str, ...], targets: dict[str, float] | None = None,
              steps: int = STEPS) -> list[list[float]]:
    """Errors of each gradient step, over rows (tokens, chances).

    ``targets`` gives each domain's share of the tokens; by default the present
    shares, flattened. The corpus keeps its total number of tokens. A domain
    without any tokens can't be raised and is left out of the fit.
    """
    folder = new_run_folder(measured.sparkSession, "domain_mixing")
    groups = write_and_reload(measured.groupBy("chances").agg(F.sum("tokens").alias("tokens")), f"{folder}/groups")

    def totals(history: list[list[float]]) -> list[float]:
        weight = F.col("tokens") * rate(F.col("chances"), history) / GRID
        return [x or 0.0 for x in groups.agg(*[F.sum(weight * F.col("chances")[i]) for i in range(len(domains))]).first()]

    present = totals([])
    everything = sum(present)
    if not everything:
        return []
    wanted = [targets.get(d, 0.0) if targets else (n / everything) ** FLATTENING for d, n in zip(domains, present)]
    wanted = [w if n else 0.0 for w, n in zip(wanted, present)]
    wanted = [everything * w / (sum(wanted) or 1.0) for w in wanted]
    history: list[list[float]] = []
    now = present
    while len(history) < steps:
        errors = [(n - w) / p if p else 0.0 for n, w, p in zip(now, wanted, present)]
        if max(map(abs, errors)) < TOLERANCE:
            break
        history.append(errors)
        now = totals(history)
    return history


def repeats(rate: Column, doc_id: Column) -> Column:
    """Whole number of readings: the rate rounded up or down, by a hash of the id, so that it is met on average."""
    return F.floor(rate + F.pmod(F.xxhash64(F.lit("mixing"), doc_id), F.lit(1 << 20)) / float(1 << 20)).cast("int")


def mix_documents(docs: DataFrame, domain: str = "lang", targets: dict[str, float] | None = None) -> DataFrame:
    """(doc_id, domain, tokens, rate, repeats) for every row of ``docs`` (doc_id, text and the domain column).

    ``domain`` is the likeliest one by the text. Documents of unknown domain take part;
    null and empty texts have no tokens and the rate of an average document. Repeated rows are each rated.
    """
    model = learn_domains(docs, domain)
    measured = write_and_reload(
        docs.select("doc_id", tokens(F.col("text")).alias("tokens"), model.chances(F.col("text")).alias("chances")),
        f"{new_run_folder(docs.sparkSession, 'domain_mixing')}/measured")
    history = fit_rates(measured, model.domains, targets)
    likeliest = F.lit(list(model.domains))[F.array_position("chances", F.array_max("chances")).cast("int") - 1]
    return (measured.select("doc_id", likeliest.alias("domain"), "tokens", rate(F.col("chances"), history).alias("rate"))
            .withColumn("repeats", repeats(F.col("rate"), F.col("doc_id"))))


def apply_mixture(docs: DataFrame, domain: str = "lang", targets: dict[str, float] | None = None) -> DataFrame:
    """``docs`` as they are to be read: with ``rate`` and ``repeats``, and without the rows to be read 0 times.

    Columns of those names in ``docs`` are replaced.
    """
    model = learn_domains(docs, domain)
    history = fit_rates(docs.select(tokens(F.col("text")).alias("tokens"), model.chances(F.col("text")).alias("chances")), model.domains, targets)
    rated = F.transform(F.transform(F.array(model.chances(F.col("text"))), lambda c: rate(c, history)),
                        lambda r: F.struct(r.alias("rate"), repeats(r, F.col("doc_id")).alias("repeats")))
    # A generated row is not worked out again where it is filtered.
    return docs.drop("rate", "repeats").select("*", F.inline(rated)).filter("repeats > 0")


def documents_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that flatten the weights of the languages in the ``documents`` table."""
    return mix_documents(table(spark, folder, "documents"))
