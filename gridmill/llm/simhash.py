"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, and documents link where few bits differ. Comparing
all pairs is out of the question, so the bits are cut into segments: if two
fingerprints differ in at most d bits, then the differences cannot exceed every
segment's share, and some segment differs in few bits or none. Each fingerprint
is filed under its exact segment values and looked up under the small Hamming
balls around them; whole distances of the matches are then verified. Equal
fingerprints are one entry throughout, so a group of copies costs one lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.components import connected_components
from gridmill.llm.tables import table
from gridmill.runtime import new_run_folder, write_and_reload

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 for a text without words.

    Words are split at ASCII white space after lower-casing A-Z; shingles are
    hashed with XXH64. A text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        starts = [0, *(gaps[: len(words) - shingle_words] + 1).tolist()]
        ends = [*gaps[shingle_words - 1 :].tolist(), len(joined)]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, print) for every row; a null text counts as empty. Other columns are not read."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (fingerprint((t.as_py() or "").encode(), shingle_words) for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "print"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(of_batches, "id long, print long")


def segments(max_bits: int, count: int) -> list[tuple[int, int, int]]:
    """(lowest bit, width, radius) of each segment of 64 bits.

    The radii plus one add up to ``max_bits + 1``: were every segment's distance
    above its radius, the whole distance would exceed ``max_bits``.
    """
    count = min(count, max_bits + 1)
    borders = [64 * i // count for i in range(count + 1)]
    spare = max_bits + 1 - count
    return [(a, b - a, spare // count + (i < spare % count)) for i, (a, b) in enumerate(zip(borders, borders[1:]))]


def ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` bits set."""
    found = {0}
    for _ in range(radius):
        found |= {m | 1 << bit for m in found for bit in range(width)}
    return sorted(found)


def cheapest_count(prints: int, max_bits: int) -> int:
    """Number of segments with the fewest lookups and comparisons for so many distinct fingerprints.

    Longer segments need larger balls, but fewer fingerprints share a value by
    chance. That chance grows with the table, so large tables take fewer segments.
    Any number finds the same pairs.
    """
    def cost(count: int) -> float:
        sizes = [(width, sum(comb(width, bits) for bits in range(radius + 1))) for _, width, radius in segments(max_bits, count)]
        return sum(size * (1 + prints / 2**width) for width, size in sizes)

    # A single segment of 64 bits would look up every fingerprint within reach.
    return min(range(min(2, max_bits + 1), max_bits + 2), key=cost)


def near_prints(prints: DataFrame, max_bits: int = MAX_BITS, segment_count: int | None = None) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` has one row (id, print) per distinct fingerprint. A pair may
    appear more than once. Without ``segment_count`` (2 or more) the rows are counted to find the cheapest.
    """
    def filed(segment: int, low: int, width: int, masks: list[int]):
        """Keys of one segment's value with each mask applied."""
        value = F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        return F.transform(F.lit(masks).cast("array<long>"), lambda mask: value.bitwiseXOR(mask) * len(cut) + segment)

    cut = segments(max_bits, segment_count or cheapest_count(prints.count(), max_bits))
    exact = F.concat(*[filed(i, low, width, [0]) for i, (low, width, _) in enumerate(cut)])
    sought = F.concat(*[filed(i, low, width, ball(width, radius)) for i, (low, width, radius) in enumerate(cut)])
    index = prints.select(F.explode(exact).alias("key"), F.col("id").alias("b"), F.col("print").alias("print_b"))
    probes = prints.select(F.explode(sought).alias("key"), F.col("id").alias("a"), F.col("print").alias("print_a"))
    differing = F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b")))
    return (probes.join(index, "key")
            .filter((F.col("print_a") < F.col("print_b")) & (differing <= max_bits))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every row: (doc_id, fingerprint, component_id).

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest id that links lead to, the row's own included. Rows without words
    share the fingerprint zero and link like others. A repeated row appears as
    often as it came; an empty table gives no rows. A row with a null id
    gets the component of the rows with its very fingerprint, or null where none of
    them has an id; it links nothing else.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near_duplicates")
    prints = write_and_reload(fingerprints(docs, id_column, text_column, shingle_words), f"{folder}/prints")
    distinct = write_and_reload(prints.groupBy("print").agg(F.min("id").alias("id")), f"{folder}/distinct")
    links = near_prints(distinct.filter("id is not null"), max_bits)
    roots = connected_components(links, f"{folder}/components")
    named = distinct.join(roots, distinct.id == roots.node, "left").select(
        "print", F.coalesce("root", "id").alias("component_id"))
    return prints.join(named, "print").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the document of the smallest id of each near-duplicate group, all columns kept.

    Of repeated rows with one id a single row stays. Rows with a null id cannot
    be told apart and stay as they are.
    """
    known = docs.filter(F.col(id_column).isNotNull())
    groups = near_duplicates(known, id_column, text_column, shingle_words, max_bits)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(id_column)).distinct()
    return (known.join(kept, id_column, "left_semi").dropDuplicates([id_column]).select(*docs.columns)
            .unionByName(docs.filter(F.col(id_column).isNull())))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(table(spark, folder, "documents"))
