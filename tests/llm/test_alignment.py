"""Token alignment against a plain version that looks at every token end."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from gridmill.llm.token_alignment import Aligner, ByteTokens, PieceTokens, align_tokens, aligned_documents, linked_pairs, shared_cuts
from tests.llm.rows import ODD, corpus


@pytest.fixture(scope="module")
def vocabularies():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return str(folder / "byte_bpe_50k.json"), str(folder / "piece_bpe_32k.model")


def plain_groups(text, byte_tokens, pieces):
    """Groups of (A ids, B ids) of one text, by comparing the sets of token ends."""
    byte_tokens.encode_special_tokens = True
    a = byte_tokens.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    letters = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    known = {chr(x): x for x in letters} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in letters)}
    bytes_a = [bytes(known[c] for c in token) for token in a.tokens]
    bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    whole = (" " + text).encode()
    if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return []
    ends = lambda parts: np.cumsum([len(p) for p in parts]).tolist()
    ends_a, ends_b = ends(bytes_a), ends(bytes_b)
    groups, low = [], 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        groups.append(([i for i, e in zip(a.ids, ends_a) if low < e <= cut], [i for i, e in zip(b, ends_b) if low < e <= cut]))
        low = cut
    return groups


def test_alignment_equals_the_plain_version(spark, vocabularies):
    # Made-up texts: special strings, scripts with several bytes a letter, runs that the two vocabularies cut differently.
    texts = [*ODD[:-1], (7, "Tokenizers disagree on antidisestablishmentarianism, naïveté and 12345678."), (8, "<s> plain <|endoftext|> text </s>"),
             (9, "x" + "!" * 3001), (10, "ab" * 700 + " 日本語 \t\t text"), (11, "Tokenizers disagree."), (12, "▁ kept?"), (13, "  two  spaces ")]
    byte_tokens = Tokenizer.from_file(vocabularies[0])
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    groups = [(i, plain_groups(t or "", byte_tokens, pieces)) for i, t in texts]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for _, g in groups]
    count = Counter(pair for linked in links for pair in linked)
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(highest.get(a, 0), n)
    want = []
    for (i, g), linked in zip(groups, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        want.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), linked.total(),
                     sum(n for (a, b), n in linked.items() if count[a, b] == highest[a]), sum(n * count[p] for p, n in linked.items()),
                     hashlib.sha256(text.encode()).hexdigest() if g else ""))
    got = align_tokens(corpus(spark, texts), *vocabularies).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_each_distinct_word_is_encoded_once(vocabularies):
    aligner, encoded = Aligner(ByteTokens(vocabularies[0]), PieceTokens(vocabularies[1])), [[], []]
    for coder, seen in zip(aligner.coders, encoded):
        coder.encode = lambda texts, seen=seen, encode=coder.encode: seen.extend(texts) or encode(texts)
    results, *_ = aligner.align([f"the same words again and again in text {i}" for i in range(100)])
    assert len(results["n_a"]) == 100 and min(results["n_a"]) >= 9
    assert [sorted(" ".join(seen).split()) for seen in encoded] == [sorted({*"the same words again and in text".split(), *map(str, range(100))})] * 2


def test_words_align_as_in_their_whole_text(vocabularies):
    # Made-up texts with every kind of white space and some marks at the borders of words.
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "\x85", "a", "the", "'s", "12", "!", "\u0301", "é", "日本", "<s>", "▁"]
    random = np.random.default_rng(5)
    texts = ["".join(random.choice(parts[: 17 + i % 2], random.integers(0, 12))) for i in range(2000)]
    byte_tokens, pieces = Tokenizer.from_file(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    written = [";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in plain_groups(t, byte_tokens, pieces)) for t in texts]
    results, *_ = Aligner(ByteTokens(vocabularies[0]), PieceTokens(vocabularies[1])).align(texts)
    assert results["groups_sha256"] == [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]


def test_stored_rows_hold_one_document_each(spark, vocabularies):
    texts = [(i, f"text number {i}") for i in range(50)]
    rows = aligned_documents(corpus(spark, texts).coalesce(1), *vocabularies).collect()
    assert sorted(r.doc_id for r in rows) == list(range(50)) and len({r.batch for r in rows}) == 1
    # The pairs of the whole batch stand in one row only.
    assert [i for i, r in enumerate(rows) if r.pairs] == [0]
    assert all(len(r.pair_at) == len(r.times) and max(r.pair_at) < len(rows[0].pairs) for r in rows)


def test_no_documents(spark, vocabularies):
    assert align_tokens(corpus(spark, []), *vocabularies).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(61, 70)), min_size=1, max_size=4))
def test_shared_cuts_are_the_common_ends(texts):
    ends_a, ends_b, last_a, last_b, border = [], [], [], [], 0
    for a, b, last in texts:
        ends_a += sorted(border + e for e in a | {last})
        ends_b += sorted(border + e for e in b | {last})
        last_a.append(len(ends_a) - 1)
        last_b.append(len(ends_b) - 1)
        border += last
    cuts = shared_cuts(np.array(ends_a), np.array(ends_b), np.array(last_a), np.array(last_b))
    assert [ends_a[i] for i in cuts] == sorted(set(ends_a) & set(ends_b))


def test_large_groups_count_every_link():
    ids_a, ids_b = np.arange(300) % 7, np.arange(200) % 5
    keys, times = linked_pairs(ids_a, ids_b, np.array([299, 1]), np.array([199, 1]), np.array([0, 1]))
    want = Counter((0, a, b) for a in ids_a[:299].tolist() for b in ids_b[:199].tolist()) + Counter([(1, int(ids_a[299]), int(ids_b[199]))])
    assert {(k >> 42, k >> 21 & 0x1FFFFF, k & 0x1FFFFF): n for k, n in zip(keys.tolist(), times.tolist())} == want
