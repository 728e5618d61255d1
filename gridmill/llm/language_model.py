"""Language identification by prediction by partial matching over bytes.

For each language a context tree counts which byte follows which bytes, up to
``ORDER`` of them. The chance of a byte comes from its longest context; where that
context has never been followed by the byte, an escape is paid and a shorter
context is asked (escape method C). The counts are frozen after training, so a
text's exact code length is the sum of its bytes' costs. The language whose tree
codes a text in the fewest bits wins.

A tree holds only contexts that occur, so its size follows the language and not the
number of possible contexts, and languages are asked one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.quality_classifier import held_out
from gridmill.llm.slabs import Slab, slabs
from gridmill.llm.tables import table

UNDETERMINED = "und"
# Bytes of the longest context; at most 6, as a context and its next byte share one number.
ORDER = 2


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def contexts(slab: Slab, order: int = ORDER) -> np.ndarray:
    """For each byte of a slab, the bytes before it and itself as one number; zeros stand before a text's start."""
    data = lowered(slab.data).astype(np.int64)
    within = np.arange(len(data)) - np.repeat(slab.borders[:-1], np.diff(slab.borders))
    codes = data.copy()
    for back in range(1, order + 1):
        codes[back:] += np.where(within[back:] >= back, data[:-back], 0) << 8 * back
    return codes


def tree_counts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """(lang, code, n): how often each context and byte occurs in the texts of each language.

    Each batch of rows hands over one row per code seen, and these are combined before the shuffle.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for lang in dict.fromkeys(languages):
                of_slabs = [np.unique(contexts(slab, order), return_counts=True)
                            for slab in slabs(batch.column(1).filter(pa.array(languages == lang)))]
                codes, which = np.unique(np.concatenate([codes for codes, _ in of_slabs]), return_inverse=True)
                total = np.bincount(which, np.concatenate([n for _, n in of_slabs]), len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(total)], ["lang", "code", "n"])

    counted = texts.select("lang", "text").mapInArrow(of_batches, "lang string, code long, n long")
    return counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    """The value of each wanted key, from sorted keys."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


class ContextTree:
    """The frozen tree of one language, as sorted tables for each length of context.

    Method C: a context seen n times with d different successors escapes with
    chance d / (n + d). What the escape leaves is shared by the successors that the
    context doesn't know, in proportion to their chances after the shorter context.
    Before any context stands an even chance for all bytes.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, order: int = ORDER):
        self.levels: list[tuple[np.ndarray, ...]] = []
        for length in range(order + 1):
            seen, which = np.unique(codes & self._mask(length), return_inverse=True)
            times = np.bincount(which, counts)
            known, owner = np.unique(seen >> 8, return_inverse=True)
            kinds = np.bincount(owner)
            whole = np.bincount(owner, times) + kinds
            unknown = np.maximum(1 - np.bincount(owner, np.exp2(-self.bits(seen))), 1e-9)
            self.levels.append((seen, np.log2(whole[owner] / times), known, np.log2(whole * unknown / kinds)))

    @staticmethod
    def _mask(length: int) -> int:
        return (1 << 8 * (length + 1)) - 1

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """The cost of each code's last byte after the bytes before it."""
        cost = np.full(len(codes), 8.0)
        for length, (seen, bits, known, escapes) in enumerate(self.levels):
            last = codes & self._mask(length)
            cost = looked_up(seen, bits, last, cost + looked_up(known, escapes, last >> 8, 0.0))
        return cost


class LanguageModel:
    """The trees of all languages, by name."""

    def __init__(self, trees: dict[str, ContextTree], order: int = ORDER):
        self.languages, self.trees, self.order = list(trees), list(trees.values()), order

    def lengths(self, slab: Slab) -> np.ndarray:
        """Bits that each language's tree needs for each row of a slab."""
        codes, which = np.unique(contexts(slab, self.order), return_inverse=True)
        total = np.zeros((slab.rows, len(self.trees)))
        running = np.zeros(len(which) + 1)
        for i, tree in enumerate(self.trees):
            np.cumsum(tree.bits(codes)[which], out=running[1:])
            total[:, i] = running[slab.borders[1:]] - running[slab.borders[:-1]]
        return total


def learn(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count the trees of every language over all texts of ``docs`` (text, lang) with both values present.

    The driver gathers one number per language and context that occurs in it.
    """
    texts = docs.filter(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    counted = tree_counts(texts, order).toPandas()
    return LanguageModel({lang: ContextTree(of["code"].to_numpy(), of["n"].to_numpy(), order) for lang, of in counted.groupby("lang")}, order)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, training: DataFrame, order: int = ORDER) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``score`` is the winner's share if each language's chance is 2 to the minus
    bits per byte: 1 where only one language is known. Null texts and texts
    without a letter are ``und`` with score 0, as is everything if ``training``
    (text, lang) has no labelled text. Ties go to the first language by name.
    Repeated rows are each judged.
    """
    model = learn(training, order)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            best, scores = [], []
            for slab in slabs(batch.column(3)):
                if not known.languages:
                    best += [None] * slab.rows
                    scores += [0.0] * slab.rows
                    continue
                rate = known.lengths(slab) / np.maximum(np.diff(slab.borders), 1)[:, None]
                least = rate.min(axis=1, keepdims=True)
                best += [known.languages[i] for i in rate.argmin(axis=1)]
                scores += (1 / np.exp2(least - rate).sum(axis=1)).tolist()
            lettered = batch.column(2).to_pylist()
            sure = [b if ok and b is not None else UNDETERMINED for b, ok in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sure, pa.string()),
                 pa.array([s if b != UNDETERMINED else 0.0 for s, b in zip(scores, sure)], pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"),
                       has_letter(F.col("text")).alias("lettered"), "text")
    return rows.mapInArrow(of_batches, "doc_id long, held_out boolean, lang_pred string, score double")


def documents_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of ``documents``, learned from the four fifths that are not held out."""
    docs = table(spark, folder, "documents")
    return identify(docs, docs.filter(~held_out(F.col("doc_id"))))
