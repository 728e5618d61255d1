"""Quality rules whose limits follow the corpus, language by language and source by source.

Each text is measured once. Mergeable quantile sketches of the measures, one per
(language, source) and one per language, are built in every task and only merged
after the shuffle, so a very large source costs no more than others. Junk shows as
a group of its own: going up from a measure's middle, the first gap that is wider
than ``REACH`` times everything below it separates the usual texts from the rest,
and the limit lies in the middle of that gap. Where there is no such gap there is
no limit. So a group of clean texts loses none of them, a group that is full of
symbols keeps them, and the same text fails among texts without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.slabs import WHITE_SPACE, Slab, WindowHash, byte_table, mix, slabs, words
from gridmill.llm.tables import table
from gridmill.runtime import new_run_folder, write_and_reload

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REACH = 2.0
# A gap narrower than this separates nothing, however alike the texts below it are.
NARROW = 0.05
# A group's quantiles are averaged with its language's, which weigh as much as this many documents.
LANGUAGE_WEIGHT = 20
SKETCH_ACCURACY = 10_000
# The lower quartile, from which widths are taken, then the upper half in steps that get finer towards the end.
QUANTILES = [0.25, *(i / 100 for i in range(50, 100)), *(1 - 0.01 / 2**i for i in range(1, 8)), 1.0]

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals")
_SPACE = byte_table(WHITE_SPACE)
_LINE_END = byte_table(b"\n")
_SYMBOLS = byte_table(b"#*$%&|<>")
_MARKS = byte_table(b"!?")
_CAPITALS = byte_table(bytes(range(65, 91)))
_CHARACTER = ~byte_table(bytes(range(128, 192)))  # a code point's first byte


def repeated_words(rows: np.ndarray, hashes: np.ndarray, total: int) -> np.ndarray:
    """Per row, the words that stand in a three-word window which the row holds more than once."""
    if len(rows) < 3:
        return np.zeros(total, np.int64)
    whole = np.flatnonzero(rows[2:] == rows[:-2])
    window = mix(hashes[whole] + mix(hashes[whole + 1] + mix(hashes[whole + 2] + rows[whole].astype(np.uint64))))
    _, inverse, times = np.unique(window, return_inverse=True, return_counts=True)
    again = whole[times[inverse] > 1]
    covered = np.zeros(len(rows), bool)
    for step in range(3):
        covered[again + step] = True
    return np.bincount(rows[covered], minlength=total)


def measure(slab: Slab) -> list[np.ndarray]:
    """The ``COUNTS`` of each row of a slab."""
    data, total = slab.data, slab.rows
    hashed = WindowHash(data)
    starts, ends = words(slab, _SPACE)
    word_rows = slab.row_of(starts)
    line_starts, line_ends = words(slab, _LINE_END)
    solid = np.concatenate([[0], np.cumsum(~_SPACE[data])])
    filled = solid[line_ends] > solid[line_starts]
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_rows = slab.row_of(line_starts)
    lines = np.bincount(line_rows, minlength=total)
    _, first = np.unique(mix(hashed.between(line_starts, line_ends) + line_rows.astype(np.uint64)), return_index=True)
    return [
        np.bincount(word_rows, minlength=total),
        slab.totals(_CHARACTER[data] & ~_SPACE[data]),
        slab.totals(_SYMBOLS[data]),
        lines - np.bincount(line_rows[first], minlength=total),
        repeated_words(word_rows, hashed.between(starts, ends), total),
        lines,
        slab.totals(_MARKS[data]),
        slab.totals(_CAPITALS[data]),
    ]


def measure_documents(docs: DataFrame) -> DataFrame:
    """``COUNTS`` of every row of ``docs`` beside (doc_id, lang, source); a null text counts as empty."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(slab) for slab in slabs(batch.column(3))]
            counts = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * len(COUNTS)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(c.astype(np.int64)) for c in counts)], ["doc_id", "lang", "source", *COUNTS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
                       F.col("text").cast("string"))
    return rows.mapInArrow(of_batches, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def ratios() -> dict[str, Column]:
    """The measures that limits apply to, from the ``COUNTS``; more is worse in each.

    Counts are lowered by two standard deviations of chance, so that one copied
    line in a text of five does not pass for a habit.
    """
    per = lambda n, of: F.greatest(F.col(n) - 2 * F.sqrt(n), F.lit(0.0)) / F.greatest(F.col(of), F.lit(1))
    word_length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": per("n_symbols", "n_words"), "marks": per("n_marks", "n_words"), "capitals": per("n_capitals", "n_words"),
        "repeated": per("n_repeat_words", "n_words"), "copied_lines": per("n_dup_lines", "n_lines"),
        "long_words": word_length, "short_words": -word_length,
    }


def first_gap(quantiles: Column) -> Column:
    """The middle of the first wide gap between neighbouring ``QUANTILES`` of a measure; null if there is none."""
    count = len(QUANTILES) - 2
    steps = F.zip_with(F.slice(quantiles, 2, count), F.slice(quantiles, 3, count), lambda a, b: F.struct(a.alias("below"), b.alias("above")))
    wide = F.filter(steps, lambda s: s.above - s.below > REACH * (s.below - quantiles[0]) + NARROW)
    return (F.get(wide, F.lit(0)).below + F.get(wide, F.lit(0)).above) / 2


def limits(measured: DataFrame) -> DataFrame:
    """(lang, source, high) per group: ``high`` holds each measure's limit, null where it has none."""
    names = list(ratios())
    sketches = F.struct(*[F.percentile_approx(n, QUANTILES, SKETCH_ACCURACY).alias(n) for n in names])
    usual = (measured.filter("not base_failed").select("lang", "source", *[c.alias(n) for n, c in ratios().items()])
             .groupingSets([["lang", "source"], ["lang"]], "lang", "source")
             .agg(F.grouping("source").alias("whole"), F.count("*").alias("rows"), sketches.alias("own")))
    languages = usual.filter("whole = 1").select(F.col("lang").alias("of"), F.col("own").alias("wide"))
    mean = lambda own, wide: (own * F.col("rows") + wide * LANGUAGE_WEIGHT) / (F.col("rows") + LANGUAGE_WEIGHT)
    return (usual.filter("whole = 0").join(languages, F.col("lang").eqNullSafe(F.col("of")))
            .select("lang", "source", *[F.zip_with(f"own.{n}", f"wide.{n}", mean).alias(n) for n in names])
            .select("lang", "source", F.struct(*[first_gap(F.col(n)).alias(n) for n in names]).alias("high")))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept. Texts of under ``MIN_WORDS`` words (null and empty ones
    too), or with over half their words in repeated three-word windows, fail
    outright and do not shape the limits. Null languages and sources are groups
    like others; a group whose every text fails outright has no limits and needs
    none. Repeated rows are each judged.
    """
    folder = new_run_folder(docs.sparkSession, "adaptive_quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = write_and_reload(measure_documents(docs).withColumn("base_failed", failed), f"{folder}/measured")
    bounds = write_and_reload(limits(measured), f"{folder}/limits")
    group = measured.lang.eqNullSafe(bounds.lang) & measured.source.eqNullSafe(bounds.source)
    within = reduce(Column.__and__, [F.coalesce(c <= F.col(f"high.{n}"), F.lit(True)) for n, c in ratios().items()])
    return measured.join(bounds, group, "left").select(
        "doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & within).alias("kept"))


def documents_adaptive_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts over the whole ``documents`` table."""
    return judge_documents(table(spark, folder, "documents"))
