"""Token counts of whole texts under a byte-level BPE vocabulary, without making the tokens.

A text is cut into pieces as the vocabulary's pre-tokenizer does, and each piece
is merged by itself. The piece's symbols form a linked list; a heap holds every
adjacent pair that has a merge rank. The pair of lowest rank is merged again and
again, and each merge takes one symbol away, so a piece has as many tokens as it
had bytes minus its merges. No identifiers are looked up or emitted.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.tables import table

TOKEN_LIMIT = 512
# Counts of this many recent pieces are remembered by each worker; frequent words are merged once.
REMEMBERED = 1 << 19
# Longer pieces are rare and large, so they are counted afresh each time.
REMEMBERED_LENGTH = 64
GONE = 1 << 31
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class PieceCounter:
    """Counts tokens under the merges of one vocabulary file (a ``tokenizers`` JSON file of kind BPE)."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        known = {letter: byte for byte, letter in byte_letters().items()}
        to_bytes = lambda symbol: bytes(known[c] for c in symbol)
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        symbols = {bytes([b]): b for b in range(256)}
        number = lambda symbol: symbols.setdefault(symbol, len(symbols))
        # By pair of symbol numbers: the merge's rank. By rank: the number of the merged symbol.
        self.ranks, self.merged = {}, []
        for rank, (a, b) in enumerate((to_bytes(a), to_bytes(b)) for a, b in merges):
            self.ranks[number(a) << 32 | number(b)] = rank
            self.merged.append(number(a + b))
        special = sorted((t["content"] for t in content.get("added_tokens", ())), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = regex.compile(PIECE)
        self.remembered = lru_cache(REMEMBERED)(self.piece)

    def piece(self, text: str) -> int:
        """Tokens of one piece: its bytes minus the merges that apply."""
        symbols = list(text.encode())
        end = count = len(symbols)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        rank_of, merged = self.ranks.get, self.merged
        # A heap entry is the rank and, in the low bits, the place of the left symbol: equal ranks merge from the left.
        pairs = [rank << 40 | i for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(a << 32 | b)) is not None]
        heapq.heapify(pairs)
        while pairs:
            pair = heapq.heappop(pairs)
            rank, left = pair >> 40, pair & 0xFFFFFFFFFF
            right = after[left]
            if right >= end or rank_of(symbols[left] << 32 | symbols[right]) != rank:
                continue  # one of the two has been merged since
            symbols[left] = whole = merged[rank]
            symbols[right] = GONE
            count -= 1
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (rank := rank_of(whole << 32 | symbols[following])) is not None:
                    heapq.heappush(pairs, rank << 40 | left)
            previous = before[left]
            if previous >= 0 and (rank := rank_of(symbols[previous] << 32 | whole)) is not None:
                heapq.heappush(pairs, rank << 40 | previous)
        return count

    def text(self, text: str) -> int:
        """Tokens of a whole text; the strings of special tokens count as one token each."""
        parts = self.special.split(text) if self.special else [text]
        remembered, piece = self.remembered, self.piece
        return len(parts) - 1 + sum(
            remembered(p) if len(p) <= REMEMBERED_LENGTH else piece(p) for part in parts for p in self.pieces.findall(part))


@lru_cache(1)
def _shared_counter(name: str) -> PieceCounter:
    """The counter of a worker process, from the file that Spark has sent along."""
    return PieceCounter(Path(SparkFiles.get(name)).read_text(encoding="utf-8"))


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                 token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``vocabulary`` is the path of the vocabulary file on the driver; Spark sends
    it to the executors. No begin or end tokens are added and nothing is cut off.
    A null or empty text has 0 bytes and 0 tokens. Repeated rows are each counted.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = Path(vocabulary).name

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _shared_counter(name)
        for batch in batches:
            counts = [counter.text(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > token_limit)


def documents_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table under ``byte_bpe_50k.json``, found in TOKENIZER_DIR by default."""
    vocabulary = Path(tokenizer_folder or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    return count_tokens(table(spark, folder, "documents"), str(vocabulary))
