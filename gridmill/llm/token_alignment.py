"""Alignment of two tokenizers' tokens, and how widely each pairing is used.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
the text can be cut for both; between two such shared cuts lies a group whose
tokens correspond to each other as a whole. Shared cuts are found by divide and
conquer: bisecting the two lists of token ends from the middle of a stretch of
text leads to a common end near it, and both halves are treated alike until a
stretch has no shared cut inside and is a group. All stretches of one depth are
bisected together, in arrays.

No token of either kind goes on past a space that follows a visible character, so
both texts are always cut there. A batch of documents therefore aligns each of its
distinct words once, and a document's groups are those of its words in order.

The number of documents that link a pair of tokens is a corpus-wide count. Each
batch of documents first counts its own pairs, so the shuffles carry a batch's
distinct pairs and never its links. The counts then go back to the batches. A
batch is stored as one row for each of its documents and meets its counts in a
worker by itself, so a task's memory depends on the size of a batch and not on
how many batches the task gets.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.tables import table
from gridmill.llm.token_counts import PIECE, byte_letters
from gridmill.runtime import new_run_folder, write_and_reload

# Texts are aligned together up to this many bytes, so that their arrays fit in the processor's cache.
SLICE_BYTES = 1 << 20
# So much text shares a list of distinct pairs; a worker holds the links of one such batch.
BATCH_BYTES = 8 << 20
# Where a word ends and the next one starts with the space. Words keep other white space, and a space at the end of a text.
NEXT_WORD = re.compile(r"(?<=\S) (?!\Z)")
# So many distinct words are encoded as one text.
LINE_WORDS = 64
# A group with more links than this is counted by its distinct tokens.
LARGE_GROUP = 1 << 12
# A pair of tokens is one number: that of A above that of B.
TOKEN_BITS = 21
PAIR_BITS = 2 * TOKEN_BITS

RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
ALIGNED = ("batch long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pair_at array<int>, times array<long>, pairs array<long>, docs array<long>")


class ByteTokens:
    """Token numbers of whole texts under a byte-level vocabulary file, and the bytes of each token."""

    def __init__(self, path: str):
        content = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        known = {letter: byte for byte, letter in byte_letters().items()}
        special = lambda token: not set(token) <= set(known)
        numbers = {bytes(known[c] for c in token): n for token, n in content["vocab"].items() if not special(token)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["merges"]]
        made = [numbers[bytes(known[c] for c in a + b)] for a, b in merges]
        if made != sorted(made):
            raise ValueError(f"the tokens of {path} are not numbered in the order of their merges")
        merged = set(made)
        ranks = {token: n for token, n in numbers.items() if len(token) == 1 or n in merged}
        self.tokens = [b""] * (max(numbers.values()) + 1)
        for token, n in numbers.items():
            self.tokens[n] = token
        self.coder = tiktoken.Encoding(Path(path).name, pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.coder.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """Token numbers of whole texts under a sentence-piece model, which puts a space in front."""

    def __init__(self, path: str):
        self.coder = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = ((n, self.coder.id_to_piece(n)) for n in range(self.coder.get_piece_size()))
        self.tokens = [bytes([int(p[3:5], 16)]) if self.coder.is_byte(n) else p.replace("▁", " ").encode() for n, p in pieces]
        # Some models have tokens of several words; their texts can't be cut into words.
        self.within_words = not any(b" " in token.lstrip(b" ") for token in self.tokens)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode(texts, num_threads=1)


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """Indices in ``ends_a`` of all ends that both ascending lists have, ascending.

    ``last_a`` and ``last_b`` are the indices of each text's last token, whose
    ends are the same in both. Each stretch starts with a whole text.
    """
    def common(at: np.ndarray, from_a: np.ndarray, to_a: np.ndarray, side: str) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the common end nearest to token ``at`` of A, going one way; -1 where none is left inside the stretch."""
        step = 0 if side == "left" else -1
        at, other = at.copy(), np.full(len(at), -1)
        open_ = np.arange(len(at))
        while len(open_):
            inside = (at[open_] >= from_a[open_]) & (at[open_] < to_a[open_])
            at[open_[~inside]] = -1
            open_ = open_[inside]
            end = ends_a[at[open_]]
            b = np.searchsorted(ends_b, end, side=side) + step
            end_b = np.where(b >= 0, ends_b[b], -1)
            same = end_b == end
            other[open_[same]] = b[same]
            open_, end_b = open_[~same], end_b[~same]
            at[open_] = np.searchsorted(ends_a, end_b, side=side) + step
        return at, other

    cuts = [last_a]
    # A stretch's tokens: from the first up to its last one, which ends at a shared cut.
    first_a, first_b = np.concatenate([[0], last_a[:-1] + 1]), np.concatenate([[0], last_b[:-1] + 1])
    while len(first_a):
        several = (last_a > first_a) & (last_b > first_b)
        first_a, last_a, first_b, last_b = (x[several] for x in (first_a, last_a, first_b, last_b))
        middle = (first_a + last_a) // 2
        cut_a, cut_b = common(middle, first_a, last_a, "left")
        none = cut_a < 0
        cut_a[none], cut_b[none] = common(middle[none], first_a[none], last_a[none], "right")
        split = cut_a >= 0
        first_a, last_a, first_b, last_b, cut_a, cut_b = (x[split] for x in (first_a, last_a, first_b, last_b, cut_a, cut_b))
        cuts.append(cut_a)
        first_a, last_a = np.concatenate([first_a, cut_a + 1]), np.concatenate([cut_a, last_a])
        first_b, last_b = np.concatenate([first_b, cut_b + 1]), np.concatenate([cut_b, last_b])
    return np.sort(np.concatenate(cuts))


def linked_pairs(ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (document, token of A, token of B) that some group links, as one number, and how often.

    ``n_a``, ``n_b`` and ``doc`` are each group's token counts and document; the tokens stand in order of their groups.
    """
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    key = lambda d, a, b: (d << PAIR_BITS) | (a << TOKEN_BITS) | b
    large = n_a * n_b > LARGE_GROUP
    # Each token of A meets all tokens of B of its group.
    group = np.repeat(np.arange(len(n_a)), np.where(large, 0, n_a))
    token = np.arange(len(ids_a))[~np.repeat(large, n_a)]
    partners = n_b[group]
    step = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
    keys, times = np.unique(key(np.repeat(doc[group], partners), np.repeat(ids_a[token], partners),
                                ids_b[np.repeat(first_b[group], partners) + step]), return_counts=True)
    if not large.any():
        return keys, times
    all_keys, all_times = [keys], [times]
    for g in np.flatnonzero(large):
        a, times_a = np.unique(ids_a[first_a[g] : first_a[g] + n_a[g]], return_counts=True)
        b, times_b = np.unique(ids_b[first_b[g] : first_b[g] + n_b[g]], return_counts=True)
        all_keys.append(key(doc[g], a[:, None], b[None, :]).ravel())
        all_times.append((times_a[:, None] * times_b[None, :]).ravel())
    keys, at = np.unique(np.concatenate(all_keys), return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, at, np.concatenate(all_times))
    return keys, total


class Aligner:
    """Aligns batches of texts under two tokenizers."""

    def __init__(self, byte_tokens: ByteTokens, piece_tokens: PieceTokens):
        self.coders = (byte_tokens, piece_tokens)
        self.lengths = [np.array([len(t) for t in c.tokens], np.int64) for c in self.coders]
        # How a token is written in the text of groups: inside a group's half, and at the end of the half.
        self.written = [b"%d," % n for n in range(len(byte_tokens.tokens))] + [b"%d|" % n for n in range(len(byte_tokens.tokens))]
        self.written += [b"%d," % n for n in range(len(piece_tokens.tokens))] + [b"%d;" % n for n in range(len(piece_tokens.tokens))]

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray | list], pa.Table, pa.Table]:
        """Counts and group text hash of each text, the pairs that each text links, and the distinct pairs of all.

        The second holds ``text``, ``pair_at`` (in the third) and ``times``, in order of the texts; the third ``pairs``
        and ``docs``, the number of texts that link each.
        """
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        split = NEXT_WORD.split if self.coders[1].within_words else lambda text: [text]
        of_text = [np.fromiter(map(numbers.__getitem__, split(text) if text else ()), np.int64) for text in texts]
        # Words that end in a space, as some texts do, come last: they are the ones that can't be encoded together.
        order = np.argsort(np.fromiter((word[-1] == " " for word in numbers), bool, len(numbers)), kind="stable")
        place, distinct = np.argsort(order), list(numbers)
        of_text = [place[found] for found in of_text]
        words, written, word, pair, times = self._words([distinct[i] for i in order.tolist()])
        of_text = [found if words["n_a"][found].all() else found[:0] for found in of_text]
        ends = np.cumsum([len(found) for found in of_text])
        starts, flat = np.concatenate([[0], ends[:-1]]), np.concatenate(of_text)
        results = {}
        for name, count in words.items():
            running = np.concatenate([[0], np.cumsum(count[flat])])
            results[name] = running[ends] - running[starts]
        results["groups_sha256"] = [hashlib.sha256(b"".join(map(written.__getitem__, found.tolist()))[:-1]).hexdigest() if len(found) else ""
                                    for found in of_text]

        pairs, pair = np.unique(pair, return_inverse=True)
        n_pairs = np.bincount(word, minlength=len(numbers))
        first_pair = np.cumsum(n_pairs) - n_pairs
        links = [text_pairs(of_text[a:b], n_pairs, first_pair, pair, times) for a, b in slices(texts)]
        text, at, often = (np.concatenate(x) for x in zip(*((t + a, p, n) for (a, _), (t, p, n) in zip(slices(texts), links))))
        return (results, pa.table({"text": text, "pair_at": pa.array(at, pa.int32()), "times": often}),
                pa.table({"pairs": pairs, "docs": np.bincount(at, minlength=len(pairs))}))

    def _words(self, words: list[str]) -> tuple[dict[str, np.ndarray], list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and written groups of each word; each word's distinct pairs, as word, pair and times in order of the words.

        A word that a tokenizer doesn't keep byte for byte has no tokens.
        """
        parts = [(first, *self._slice(words[first:last])) for first, last in slices(words)]
        none = np.zeros(0, np.int64)
        joined = lambda arrays: np.concatenate([none, *arrays])
        return ({name: joined(counts[name] for _, counts, *_ in parts) for name in ("n_a", "n_b", "n_groups", "n_links")},
                [text for _, _, written, *_ in parts for text in written], joined((keys >> PAIR_BITS) + first for first, *_, keys, _ in parts),
                joined(keys & ((1 << PAIR_BITS) - 1) for *_, keys, _ in parts), joined(times for *_, times in parts))

    def _slice(self, texts: list[str]) -> tuple[dict[str, np.ndarray], list[bytes], np.ndarray, np.ndarray]:
        """Counts and written groups of each text, and the keys and times of :func:`linked_pairs`."""
        (ids_a, count_a), (ids_b, count_b) = self._together(texts) or self._each(texts)
        counts = {"n_a": count_a, "n_b": count_b}
        if not len(ids_a):
            zeros = np.zeros(len(texts), np.int64)
            return counts | {"n_groups": zeros, "n_links": zeros}, [b""] * len(texts), zeros[:0], zeros[:0]
        ends_a, ends_b = np.cumsum(self.lengths[0][ids_a]), np.cumsum(self.lengths[1][ids_b])
        last_a, last_b = (np.cumsum(count)[count > 0] - 1 for count in (count_a, count_b))
        cuts = ends_a[shared_cuts(ends_a, ends_b, last_a, last_b)]
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        n_a, n_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        doc = np.repeat(np.arange(len(texts)), count_a)[np.cumsum(n_a) - 1]
        counts["n_groups"] = np.bincount(doc, minlength=len(texts))
        links = np.zeros(len(texts), np.int64)
        np.add.at(links, doc, n_a * n_b)
        counts["n_links"] = links
        return counts, self._written(ids_a, ids_b, group_a, group_b, n_a, n_b, count_a + count_b), *linked_pairs(ids_a, ids_b, n_a, n_b, doc)

    def _together(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Both kinds of tokens of all words and their number in each word, from lines of many words.

        None if such lines can't be cut into the words again, or aren't kept byte for byte.
        """
        if not self.coders[1].within_words or words[-1][-1] == " ":
            return None
        lines = [" ".join(words[i : i + LINE_WORDS]) for i in range(0, len(words), LINE_WORDS)]
        whole = b" " + " ".join(lines).encode()
        ends = np.cumsum(np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)) + 1)
        found = []
        for coder, lengths in zip(self.coders, self.lengths):
            ids = list(chain.from_iterable(coder.encode(lines)))
            if b"".join(map(coder.tokens.__getitem__, ids)) != whole:
                return None
            ids = np.array(ids, np.int64)
            upto = np.searchsorted(np.cumsum(lengths[ids]), ends) + 1
            found.append((ids, np.diff(upto, prepend=0)))
        return found

    def _each(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both kinds of tokens of all texts and their number in each text; none for a text that isn't kept byte for byte."""
        both = [c.encode(texts) for c in self.coders]
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if any(b"".join(map(c.tokens.__getitem__, ids[i])) != whole for c, ids in zip(self.coders, both)):
                both[0][i] = both[1][i] = []
        counts = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in both]
        return [(np.fromiter(chain.from_iterable(ids), np.int64, n.sum()), n) for ids, n in zip(both, counts)]

    def _written(self, ids_a, ids_b, group_a, group_b, n_a, n_b, count) -> list[bytes]:
        """Each text's groups, written as ``a1,a2|b1;a3|b2,b3;``."""
        size_a, size_b = len(self.coders[0].tokens), len(self.coders[1].tokens)
        upto_a, upto_b = np.cumsum(n_a), np.cumsum(n_b)
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        at_a, at_b = np.arange(len(ids_a)), np.arange(len(ids_b))
        order[at_a + (upto_b - n_b)[group_a]] = ids_a + size_a * (at_a == upto_a[group_a] - 1)
        order[at_b + upto_a[group_b]] = ids_b + 2 * size_a + size_b * (at_b == upto_b[group_b] - 1)
        parts, ends = list(map(self.written.__getitem__, order.tolist())), np.cumsum(count)
        return [b"".join(parts[a:b]) for a, b in zip((ends - count).tolist(), ends.tolist())]


def text_pairs(of_text: list[np.ndarray], n_pairs: np.ndarray, first_pair: np.ndarray, pair: np.ndarray,
               times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair and times of every distinct pair of each text, ascending, from the numbers of its words.

    A word's ``n_pairs`` pairs stand in ``pair`` and ``times`` from ``first_pair`` on.
    """
    text = np.repeat(np.arange(len(of_text)), [len(found) for found in of_text])
    used, often = np.unique((text << 32) | np.concatenate(of_text), return_counts=True)
    text, word = used >> 32, used & 0xFFFFFFFF
    n = n_pairs[word]
    at = np.arange(n.sum()) + np.repeat(first_pair[word] - (np.cumsum(n) - n), n)
    keys = np.repeat(text << 32, n) | pair[at]
    order = np.argsort(keys)
    keys, total = keys[order], (times[at] * np.repeat(often, n))[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, np.add.reduceat(total, starts) if len(starts) else total


@lru_cache(1)
def _shared_aligner(byte_name: str, piece_name: str) -> Aligner:
    """The aligner of a worker process, from the files that Spark has sent along."""
    return Aligner(ByteTokens(SparkFiles.get(byte_name)), PieceTokens(SparkFiles.get(piece_name)))


def slices(texts: list[str | None], size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` characters; a longer text is a range of its own."""
    first = held = 0
    for i, length in enumerate(len(text or "") for text in texts):
        if i > first and held + length > size:
            yield first, i
            first, held = i, 0
        held += length
    if first < len(texts):
        yield first, len(texts)


def aligned_documents(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """One row for each document: its results, its batch, which of the batch's distinct pairs it links and how often.

    The distinct pairs, and how many documents of the batch link each, stand in the row of the batch's first document.
    """
    context = docs.sparkSession.sparkContext
    for path in (byte_vocabulary, piece_model):
        context.addFile(path)
    names = Path(byte_vocabulary).name, Path(piece_model).name

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(a, b - a) for batch in batches for a, b in slices(batch.column(1).to_pylist(), BATCH_BYTES))
        for number, batch in enumerate(parts):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            results, links, pairs = _shared_aligner(*names).align(texts)
            ends = np.cumsum(np.bincount(links["text"], minlength=len(texts)))
            listed = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.combine_chunks())
            row = {
                "batch": pa.array(np.full(len(texts), (TaskContext.get().partitionId() << 32) + number)), "doc_id": batch.column(0),
                **{n: pa.array(results[n]) for n in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")},
                **{n: listed(np.concatenate([[0], ends]), links[n]) for n in ("pair_at", "times")},
                **{n: listed([0] + [len(pairs)] * len(texts), pairs[n]) for n in ("pairs", "docs")},
            }
            yield pa.RecordBatch.from_pydict(row)

    return docs.mapInArrow(of_batches, ALIGNED)


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token groups and links of every text under two tokenizers, A and B.

    A is a byte-level vocabulary file, which is given a space and the text; B a
    sentence-piece model, which adds that space. Special tokens are neither added
    nor looked for. Gives for each row: doc_id, n_a and n_b (tokens), n_groups,
    n_links (pairs of an A and a B token in one group), count_sum (over the links:
    how many rows of ``docs`` link these two tokens), n_best (links whose pair has
    the highest such count among all pairs of its A token) and groups_sha256 (of
    the groups' token numbers, as ``a1,a2|b1;a3|b2,b3``).

    A null or empty text, or one that a tokenizer doesn't keep byte for byte, has
    no tokens: its counts are 0 and its hash is empty. Rows with null ids and
    repeated rows count like others. An empty table gives no rows.
    """
    folder = new_run_folder(docs.sparkSession, "align_tokens")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return with_corpus_counts(write_and_reload(aligned_documents(rows, byte_vocabulary, piece_model), f"{folder}/aligned"), folder)


def with_corpus_counts(aligned: DataFrame, folder: str) -> DataFrame:
    """The result of :func:`align_tokens` from stored rows of :func:`aligned_documents`; the pairs' counts are kept under ``folder``."""
    used = aligned.select("batch", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "x")).select("batch", "at", "x.pairs", "x.docs")
    counts = write_and_reload(used.groupBy(F.col("pairs").alias("pair")).agg(F.sum("docs").alias("count")), f"{folder}/counts")
    token = F.shiftright("pair", TOKEN_BITS).alias("token")
    # At most one row for each token of the vocabulary, however large the corpus.
    highest = F.broadcast(counts.groupBy(token).agg(F.max("count").alias("highest")))
    judged = counts.select("*", token).join(highest, "token").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = used.join(judged, used.pairs == judged.pair).select(F.col("batch").alias("of_batch"), "at", "count", "best")
    return aligned.drop("pairs", "docs").groupBy("batch").cogroup(answers.groupBy("of_batch")).applyInArrow(_summed, RESULT)


def _summed(documents: pa.Table, answers: pa.Table) -> pa.Table:
    """Add up, for each document of a batch, what the corpus-wide counts say of its links."""
    at, times = (pc.list_flatten(documents[n]).to_numpy() for n in ("pair_at", "times"))
    n_pairs = pc.list_value_length(documents["pair_at"]).to_numpy()
    ends = np.cumsum(n_pairs, dtype=np.int64)

    def total(name: str) -> pa.Array:
        """Sum over each document's links of what ``name`` says of their pairs."""
        by_pair = np.zeros(len(answers), np.int64)
        by_pair[answers["at"].to_numpy()] = answers[name].to_numpy()
        running = np.concatenate([[0], np.cumsum(times * by_pair[at])])
        return pa.array(running[ends] - running[ends - n_pairs])

    names = [field.split(" ")[0] for field in RESULT.split(", ")]
    found = {"n_best": total("best"), "count_sum": total("count")}
    return pa.table({n: found[n] if n in found else documents[n] for n in names})


def documents_alignment(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Alignment of the whole ``documents`` table under two public tokenizers, found in TOKENIZER_DIR by default."""
    where = Path(tokenizer_folder or os.environ["TOKENIZER_DIR"])
    return align_tokens(table(spark, folder, "documents"), str(where / "byte_bpe_50k.json"), str(where / "piece_bpe_32k.model"))
