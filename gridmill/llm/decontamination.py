"""Documents that hold passages of a benchmark, exact or lightly edited.

A document is contaminated by an item if some stretch of it can be turned into
the item by changing, adding or dropping at most a fifth of the item's words.
Case and punctuation don't count. The search has three steps:

1. If at most d words are edited, then of d + 1 parts of the item one stands in
   the document unchanged. Item-sized windows are laid where such a part occurs, so
   no contaminated place is passed over.
2. CGK embedding: a random walk copies each window's words out, moving on or
   repeating by a coin that the word and the step decide. Walks over similar texts
   fall into step again after an edit, so few edits become few differing
   places. Sampled places of the walks are the keys of a hash table of the items;
   repetitions with fresh coins bring the chance of a miss down to ``1 - RECALL``.
3. Word edit distances of the pairs found are computed in full.

Items come in blocks of bounded size, each compared with all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.slabs import BASE, Slab, WindowHash, byte_table, mix, slabs, words
from gridmill.llm.tables import table

EDITED = 0.2
RECALL = 0.995
# The share of the places of two walks that agree at least, after EDITED deletions from a long item, the least
# favourable case. The tests measure the recall that follows for each kind of edit.
AGREEING = 0.25
SAMPLED = 2
REPETITIONS = math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEING**SAMPLED))
BLOCK_ITEMS = 20_000
# Shorter items are everyday phrases, whose presence says nothing.
LEAST_WORDS = 5
LONGEST_PART = 4
FILTER_BITS = 18

_BETWEEN = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(slab: Slab) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of each word of a slab, A-Z in lower case; words are letters, digits and all beyond ASCII."""
    starts, ends = words(slab, _BETWEEN)
    return WindowHash(_LOWER[slab.data]).between(starts, ends), slab.row_of(starts)


def parts(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` words in a row."""
    count = max(0, len(hashes) - length + 1)
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out = out * np.uint64(BASE) + hashes[i : i + count]
    return mix(out)


def walk_keys(windows: np.ndarray) -> np.ndarray:
    """Keys (windows, repetitions) from the sampled places of each window's random walks; windows have equal lengths."""
    count, length = windows.shape
    steps = 2 * length
    coins = np.random.default_rng(length).integers(0, 2**64, (steps, REPETITIONS), np.uint64) | np.uint64(1)
    places = np.random.default_rng(length + 2**32).random((REPETITIONS, steps)).argsort(axis=1)[:, :SAMPLED]
    sampled = np.zeros((steps, REPETITIONS), bool)
    sampled[places.ravel(), np.repeat(np.arange(REPETITIONS), places.shape[1])] = True
    padded = np.concatenate([windows, np.zeros((count, 1), np.uint64)], axis=1)
    rows = np.arange(count)[:, None]
    at = np.zeros((count, REPETITIONS), np.int64)
    keys = np.broadcast_to(mix(np.arange(REPETITIONS, dtype=np.uint64) + np.uint64(length << 32)), at.shape).copy()
    for coin, picked in zip(coins, sampled):
        symbol = padded[rows, at]
        keys[:, picked] = mix(keys[:, picked] * np.uint64(BASE) + symbol[:, picked])
        at = np.minimum(at + ((symbol * coin) >> np.uint64(63)).astype(np.int64), length)
    return keys


def edits(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits between ``item`` and any stretch of ``text``."""
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        below = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[i], below]) - columns) + columns
    return int(row.min())


class Items:
    """A block of benchmark items, ready to be looked up."""

    def __init__(self, ids: list, texts: list[str]):
        hashed = [word_hashes(slab)[0] for text in texts for slab in slabs(pa.array([text]))]
        self.ids = [i for i, h in zip(ids, hashed) if len(h) >= LEAST_WORDS]
        self.words = [h for h in hashed if len(h) >= LEAST_WORDS]
        self.allowed = [int(EDITED * len(h)) for h in self.words]
        known: dict[int, list[tuple[int, int, int]]] = {}
        for number, (item, allowed) in enumerate(zip(self.words, self.allowed)):
            length = min(LONGEST_PART, len(item) // (allowed + 1))
            hashes = parts(item, length)
            for part in range(allowed + 1):
                offset = part * len(item) // (allowed + 1)
                known.setdefault(length, []).append((int(hashes[offset]), number, offset))
        self.parts = {}
        for length, found in known.items():
            found.sort()
            keys = np.array([k for k, *_ in found], np.uint64)
            maybe = np.zeros(1 << FILTER_BITS, bool)
            maybe[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.parts[length] = (maybe, keys, np.array([f[1:] for f in found]))
        by_length: dict[int, list[int]] = {}
        for number, item in enumerate(self.words):
            by_length.setdefault(len(item), []).append(number)
        keys = [(walk_keys(np.stack([self.words[n] for n in numbers])), numbers) for numbers in by_length.values()]
        flat = np.concatenate([k.ravel() for k, _ in keys]) if keys else np.zeros(0, np.uint64)
        owner = np.concatenate([np.repeat(n, REPETITIONS) for _, n in keys]) if keys else np.zeros(0, np.int64)
        order = np.argsort(flat, kind="stable")
        self.keys, self.owner = flat[order], owner[order]

    def windows(self, hashes: np.ndarray, rows: np.ndarray) -> set[tuple[int, int, int]]:
        """(row, first word, words) of item-sized windows around unchanged parts of items."""
        found = set()
        for length, (maybe, keys, owners) in self.parts.items():
            here = parts(hashes, length)
            likely = np.flatnonzero(maybe[here >> np.uint64(64 - FILTER_BITS)])
            low = np.searchsorted(keys, here[likely], "left")
            high = np.searchsorted(keys, here[likely], "right")
            for at, a, b in zip(likely[high > low], low[high > low], high[high > low]):
                if rows[at] == rows[at + length - 1]:
                    found.update((int(rows[at]), int(at - offset), len(self.words[item])) for item, offset in owners[a:b])
        return found

    def matches(self, slab: Slab) -> dict[tuple[int, int], int]:
        """Fewest edits by (row of the slab, item) for each pair within the allowed edits."""
        hashes, rows = word_hashes(slab)
        borders = np.searchsorted(rows, np.arange(slab.rows + 1))
        by_length: dict[int, list[tuple[int, int]]] = {}
        for row, first, length in self.windows(hashes, rows):
            by_length.setdefault(length, []).append((row, first))
        pairs = set()
        for length, places in by_length.items():
            windows = np.zeros((len(places), length), np.uint64)
            for i, (row, first) in enumerate(places):
                a, b = max(first, borders[row]), min(first + length, borders[row + 1])
                windows[i, a - first : b - first] = hashes[a:b]
            keys = walk_keys(windows)
            low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
            for i, repetition in zip(*np.nonzero(high > low)):
                pairs.update((*places[i], int(item)) for item in self.owner[low[i, repetition] : high[i, repetition]])
        best: dict[tuple[int, int], int] = {}
        for row, first, item in pairs:
            allowed = self.allowed[item]
            if best.get((row, item)) == 0:
                continue
            a = max(first - allowed, borders[row])
            distance = edits(self.words[item], hashes[a : min(first + len(self.words[item]) + allowed, borders[row + 1])])
            if distance <= allowed:
                best[row, item] = min(distance, best.get((row, item), distance))
        return best


def item_blocks(benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> Iterator[Items]:
    """The items of ``benchmark`` (item_id, text) in blocks; those of fewer than ``LEAST_WORDS`` words are left out."""
    ids, texts = [], []
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == block_items:
            yield Items(ids, texts)
            ids, texts = [], []
    if ids:
        yield Items(ids, texts)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(doc_id, item_id, edits) for every document and item it holds.

    A null text holds nothing; repeated rows are each reported, as are items of
    equal text. Without items or documents there are no rows.
    """
    schema = "doc_id long, item_id long, edits int"
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark, block_items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def of_batches(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                hits = [(slab.first + row, items.ids[item], n) for slab in slabs(batch.column(1))
                        for (row, item), n in sorted(items.matches(slab).items())]
                taken = batch.column(0).take(pa.array([h[0] for h in hits], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [taken, pa.array([h[1] for h in hits], pa.int64()), pa.array([h[2] for h in hits], pa.int32())],
                    ["doc_id", "item_id", "edits"])

        found = found.unionByName(rows.mapInArrow(of_batches, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all columns stay as they are."""
    column = docs.columns.index(text_column)
    names = [f"c{i}" for i in range(len(docs.columns))]
    clean = docs.toDF(*names)
    for block in item_blocks(benchmark, block_items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def of_batches(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for slab in slabs(batch.column(column)):
                    keep[[slab.first + row for row, _ in shared.value.matches(slab)]] = False
                yield batch.filter(pa.array(keep))

        clean = clean.mapInArrow(of_batches, clean.schema)
    return clean.toDF(*docs.columns)


def documents_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
