"""Exact removal of long strings that stand earlier in the corpus, by suffix sorting in shards.

Every string of ``WIDTH`` bytes that also starts earlier loses its bytes. The
corpus is far too large for one suffix array, and shards cut by document would
all have to be compared with each other, so shards are cut by content:

1. Each string of ``WIDTH`` bytes is filed under its *anchor*, the stretch of
   ``ANCHOR`` bytes inside it with the smallest hash. Equal strings have equal
   anchors. Neighbouring strings mostly share one, so a text has one entry, the
   *context* of that anchor, for some 35 strings.
2. An anchor that occurs once has nothing to remove. Of equal contexts all but
   the first go as a whole.
3. Anchors with several different contexts are left: the places where a repeat
   begins, ends or was edited. Their contexts meet in one shard, whose suffixes
   are sorted by Larsson-Sadakane refinement to a depth of ``WIDTH``; strings
   that are still in one group there are equal.
4. An anchor that very many contexts share is known from a first count, and its
   contexts are dealt over several shards from the start. Each shard then hands
   on the first of its equal strings, and those are merged by their hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.llm.slabs import Slab, WindowHash, slabs
from gridmill.llm.tables import table
from gridmill.runtime import new_run_folder, write_and_reload

WIDTH = 100
ANCHOR = 32
# Contexts of one anchor in one shard, and bytes that a shard sorts at once unless one anchor has more.
SHARD_CONTEXTS = 2_000
SHARD_BYTES = 4 << 20

PLACE = "doc long, at long"
# A place is the document and, in one number, 31 bits of the text's hash and the byte offset.
OFFSET_BITS = 32


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row, by joining stretches of doubled length."""
    out, span = values, 1
    while 2 * span <= width:
        out, span = np.minimum(out[:-span], out[span:]), 2 * span
    count = len(values) - width + 1
    return np.minimum(out[:count], out[width - span : width - span + count])


def contexts(slab: Slab, width: int = WIDTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """(anchor's hash, context's hash, row, offset, strings) for each context of a slab's texts."""
    count = len(slab.data) - width + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashed = WindowHash(slab.data)
    anchors = hashed.windows(anchor)
    least = smallest(anchors, width - anchor + 1)
    starts = np.arange(count)
    rows = slab.row_of(starts)
    whole = starts + width <= slab.borders[rows + 1]
    opens = np.ones(count, bool)
    # A string's anchor is its leftmost smallest stretch; where that stood at the last start, the next string has another.
    opens[1:] = (least[1:] != least[:-1]) | (anchors[: count - 1] == least[:-1]) | (rows[1:] != rows[:-1])
    borders = np.append(np.flatnonzero(opens | ~whole), count)
    first = np.flatnonzero(opens & whole)
    after = borders[np.searchsorted(borders, first, side="right")]
    return (least[first].view(np.int64), hashed.between(first, after + width - 1).view(np.int64), rows[first] + slab.first,
            first - slab.borders[rows[first]], after - first)


def place(doc_id: Column, text: Column) -> tuple[Column, Column]:
    """(doc, part) that tell texts apart: nulls come last, and texts that share an id are ordered by their hash."""
    return (F.coalesce(doc_id.cast("long"), F.lit(2**63 - 1)).alias("doc"),
            F.pmod(F.xxhash64(text), F.lit(2 ** (63 - OFFSET_BITS))).alias("part"))


def find_contexts(texts: DataFrame, width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """(anchor, context, doc, at, strings, again) for the contexts of all texts (doc, part, text).

    Copies within one batch of rows are settled on the spot: ``again`` marks
    them, and they are dealt out at random instead of by their anchor. So a
    passage that very many documents share sends one row a batch to its anchor.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, parts = (batch.column(i).to_numpy() for i in (0, 1))
            for_slab = [contexts(slab, width, anchor) for slab in slabs(batch.column(2))]
            if not for_slab:
                continue
            anchors, whole, rows, offsets, strings = (np.concatenate(c) for c in zip(*for_slab))
            doc, at = docs[rows], (parts[rows] << OFFSET_BITS) | offsets
            order = np.lexsort((at, doc, whole))
            equal = whole[order][1:] == whole[order][:-1]
            head = np.concatenate([[True], ~equal]) if len(order) else np.zeros(0, bool)
            first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))] if len(order) else order
            again = np.zeros(len(order), bool)
            again[order] = (doc[order] != doc[first]) | (at[order] != at[first])
            anchors = np.where(again, (doc + at * 31) ^ whole, anchors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (anchors, whole, doc, at, strings.astype(np.int32), again)],
                ["anchor", "context", "doc", "at", "strings", "again"])

    return texts.select("doc", "part", "text").mapInArrow(of_batches, f"anchor long, context long, {PLACE}, strings int, again boolean")


def equal_groups(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A number for each start such that equal numbers mean equal ``data[start:start + width]``.

    Suffixes are first sorted by eight bytes. Each refinement then sorts only the
    groups that are still tied, by the rank of the suffix that many bytes
    further on, which doubles the depth.
    """
    padded = np.concatenate([data, np.zeros(width + 8, np.uint8)])
    key = np.zeros(len(data), np.uint64)
    depth = min(8, width)
    for i in range(depth):
        key = (key << np.uint64(8)) | padded[i : i + len(data)]
    order = np.argsort(key, kind="stable")
    rank = np.zeros(len(data) + width, np.int64)
    tied = _regroup(rank, order, key[order], np.arange(len(order)))
    while depth < width and len(tied[0]):
        step = min(depth, width - depth)
        places, slots = tied
        key = (rank[places] << 32) | rank[places + step]
        order = np.argsort(key, kind="stable")
        tied = _regroup(rank, places[order], key[order], slots)
        depth += step
    return rank[starts]


def _regroup(rank: np.ndarray, places: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank sorted suffixes by the slot of the first with an equal key; return those that are still tied, and their slots."""
    head = np.concatenate([[True], keys[1:] != keys[:-1]])
    rank[places] = slots[np.maximum.accumulate(np.where(head, np.arange(len(keys)), 0))]
    alone = head & np.concatenate([head[1:], [True]])
    return places[~alone], slots[~alone]


def repeats_in_shard(shard: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """(doc, at, hash, is split, is repeated) of each string of a shard's contexts (anchor, doc, at, split, content)."""
    lengths = np.fromiter((len(c) for c in shard["content"].to_pylist()), np.int64, len(shard))
    data = np.frombuffer(b"".join(shard["content"].to_pylist()), np.uint8)
    begins = np.cumsum(lengths) - lengths
    strings = np.maximum(lengths - width + 1, 0)
    row = np.repeat(np.arange(len(shard)), strings)
    within = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    starts = begins[row] + within
    doc, at = shard["doc"].to_numpy()[row], shard["at"].to_numpy()[row] + within
    group = equal_groups(data, starts, width)
    order = np.lexsort((at, doc, group))
    sorted_group = group[order]
    head = np.concatenate([[True], sorted_group[1:] != sorted_group[:-1]]) if len(order) else np.zeros(0, bool)
    first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))] if len(order) else order
    repeated = np.zeros(len(order), bool)
    repeated[order] = (doc[order] != doc[first]) | (at[order] != at[first])
    split = shard["split"].to_numpy(zero_copy_only=False)[row]
    hashes = WindowHash(data).between(starts, starts + width).view(np.int64) if split.any() else np.zeros(len(row), np.int64)
    return doc, at, hashes, split, repeated


def sort_shards(open_contexts: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc, at, strings, hash) from contexts that are gathered and ordered by anchor.

    ``hash`` is null for runs of ``strings`` repeated strings; otherwise the row is a
    string of a split anchor that is new in its shard.
    """
    def settled(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, at, hashes, split, repeated = repeats_in_shard(pa.Table.from_batches(parts), width)
        gone = np.flatnonzero(repeated)
        opens = np.ones(len(gone), bool)
        opens[1:] = (np.diff(gone) != 1) | (np.diff(at[gone]) != 1) | (np.diff(doc[gone]) != 0)
        heads = np.flatnonzero(opens)
        new = np.flatnonzero(split & ~repeated)
        for picked, length, known in ((gone[heads], np.diff(np.append(heads, len(gone))), None), (new, np.ones(len(new)), hashes[new])):
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[picked]), pa.array(at[picked]), pa.array(length.astype(np.int32)),
                 pa.nulls(len(picked), pa.int64()) if known is None else pa.array(known)], ["doc", "at", "strings", "hash"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                if held and sum(b.nbytes for b in held) >= SHARD_BYTES:
                    # Finish the anchor at hand, then sort what has been gathered.
                    other = np.flatnonzero(batch.column(0).to_numpy() != held[-1].column(0)[-1].as_py())
                    same = int(other[0]) if len(other) else batch.num_rows
                    held.append(batch.slice(0, same))
                    batch = batch.slice(same)
                    if batch.num_rows:
                        yield from settled(held)
                        held = []
                else:
                    held.append(batch)
                    break
        if held:
            yield from settled(held)

    return open_contexts.select("anchor", "doc", "at", "split", "content").mapInArrow(of_batches, f"{PLACE}, strings int, hash long")


def shared_anchors(found: DataFrame, shard_contexts: int = SHARD_CONTEXTS) -> DataFrame:
    """(anchor, shards) for anchors with more than ``shard_contexts`` contexts; counts combine before they are shuffled."""
    return (found.filter("not again").groupBy("anchor").agg(F.count("*").alias("contexts")).filter(F.col("contexts") > shard_contexts)
            .select("anchor", F.ceil(F.col("contexts") / shard_contexts).alias("shards")))


def find_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH,
                 anchor: int = ANCHOR, shard_contexts: int = SHARD_CONTEXTS) -> DataFrame:
    """(doc, part, runs) for texts with repeated strings: ``runs`` are (first byte, end) of their bytes, unordered."""
    folder = new_run_folder(docs.sparkSession, "repeated_text")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(*place(F.col(id_column), text), text.alias("text"))
    found = find_contexts(texts, width, anchor)
    shared = write_and_reload(shared_anchors(found, shard_contexts), f"{folder}/shared")
    by_context = Window.partitionBy("anchor", "shard", "context").orderBy("doc", "at")
    by_shard = Window.partitionBy("anchor", "shard")
    new = F.when(~F.col("again"), F.col("context"))
    filed = (
        found.join(shared, "anchor", "left")
        .withColumn("split", F.col("shards").isNotNull())
        .withColumn("shard", F.pmod("context", F.coalesce("shards", F.lit(1))))
        .repartition("anchor", "shard")
        .withColumn("first", F.first(F.struct("doc", "at")).over(by_context))
        .withColumn("repeated", F.col("again") | (F.col("first") != F.struct("doc", "at")))
        .withColumn("various", F.col("split") | (F.min(new).over(by_shard) != F.max(new).over(by_shard)))
        .filter(F.col("repeated") | F.col("various")))
    filed = write_and_reload(filed.select("anchor", "shard", "split", "doc", "at", "strings", "repeated"), f"{folder}/filed")

    part, offset = F.shiftright("at", OFFSET_BITS), F.col("at").bitwiseAND(F.lit((1 << OFFSET_BITS) - 1))
    still_open = filed.filter(~F.col("repeated")).select(
        "anchor", "shard", "split", "doc", part.alias("part"), "at", (offset + 1).cast("int").alias("begin"),
        (F.col("strings") + width - 1).alias("length"))
    gathered = (
        texts.join(still_open, ["doc", "part"])
        .select("anchor", "shard", "doc", "at", "split", F.col("text").cast("binary").substr(F.col("begin"), F.col("length")).alias("content"))
        .repartition("anchor", "shard").sortWithinPartitions("anchor", "shard"))
    sorted_out = write_and_reload(sort_shards(gathered, width), f"{folder}/sorted")
    across = (sorted_out.filter("hash is not null")
              .withColumn("first", F.first(F.struct("doc", "at")).over(Window.partitionBy("hash").orderBy("doc", "at")))
              .filter(F.col("first") != F.struct("doc", "at")))
    runs = (filed.filter("repeated").select("doc", "at", "strings")
            .unionByName(sorted_out.filter("hash is null").select("doc", "at", "strings"))
            .unionByName(across.select("doc", "at", "strings")))
    return runs.groupBy("doc", part.alias("part")).agg(
        F.collect_list(F.struct(offset.alias("first"), (offset + F.col("strings") + width - 1).alias("end"))).alias("runs"))


def merged(runs: list[dict]) -> list[tuple[int, int]]:
    """Runs in order, with those that touch or overlap joined."""
    joined: list[tuple[int, int]] = []
    for first, end in sorted((r["first"], r["end"]) for r in runs):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((first, end))
    return joined


def removal_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans) for every row of ``docs``.

    A byte goes if some string of 100 bytes around it also starts earlier: in a
    document of smaller id, or further up in the same one. Strings never cross
    documents, and are judged on the texts as they came. ``spans`` holds the removed
    (first, end) in bytes. A null text counts as empty; a null id comes after
    all others. Rows equal in id and text are one document and get the same result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), *place(F.col(id_column), text), text.alias("text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                data, spans = text.as_py().encode(), merged(runs.as_py() or [])
                kept, at = hashlib.sha256(), 0
                for first, end in [*spans, (len(data), len(data))]:
                    kept.update(data[at:first])
                    at = end
                rows.append((len(data), sum(b - a for a, b in spans), len(spans), kept.hexdigest(), [{"first": a, "end": b} for a, b in spans]))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    found = texts.join(find_repeats(docs, id_column, text_column, **options), ["doc", "part"], "left").select("doc_id", "text", "runs")
    return found.mapInArrow(of_batches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                        "spans array<struct<first: long, end: long>>")


def documents_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Removal of repeated strings over the whole ``documents`` table."""
    return removal_report(table(spark, folder, "documents")).drop("spans")
