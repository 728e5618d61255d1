"""Spot-signature fingerprints against a plain version over word lists."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from gridmill.llm.spot_signatures import ANCHORS, edited_fingerprints, likeness, signatures
from tests.llm.rows import ODD, corpus


def plain_chains(text):
    """The chains of content words that signatures are made of; the whole text if it has none."""
    words = ["", *(w for w in re.split(r"[\W_]+", text.lower()) if w)]
    anchor = lambda w: not w or w in ANCHORS
    chains = set()
    for i, word in enumerate(words):
        if anchor(word) and i + 1 < len(words) and not anchor(words[i + 1]):
            chains.add(tuple([w for w in words[i + 1:] if not anchor(w)][:4]))
    return chains or ({text} if text else set())


def alike(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


TEXTS = [
    (10, "The quick brown fox jumps over the lazy dog and then it runs to the old red barn by the river."),
    (11, "the the of and"), (12, "of"), (13, "Der alte Mann und das weite Meer, am Ende der Straße."), (14, "?!"),
    (15, "menu | home | about"), (16, "one"), (17, "a quick brown fox, jumps over"), (18, "# marks # of ## no word"),
]


def test_signatures_are_the_chains_after_anchors(spark):
    rows = [(i, t or "") for i, t in ODD + TEXTS if i is not None and (t or "").strip("\x00") == (t or "")]
    found = corpus(spark, rows).select("doc_id", signatures(F.col("text")).alias("found")).collect()
    want = {i: plain_chains(t) for i, t in rows}
    assert {r.doc_id: len(r.found) for r in found} == {i: len(c) for i, c in want.items()}
    sets = {r.doc_id: set(r.found) for r in found}
    assert len(sets[10] & sets[17]) == len(want[10] & want[17]) == 1


def test_fingerprints_before_and_after_the_edit(spark):
    rows = TEXTS + [(20, TEXTS[0][1]), (1, None), (2, "")]
    got = {r.doc_id: r for r in edited_fingerprints(corpus(spark, rows)).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    for place, (i, text) in enumerate(ordered):
        following = ordered[(place + 1) % len(ordered)][1]
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        row, chains = got[i], plain_chains(text)
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert len(row.fingerprint) == 8 * len(chains)
        assert row.near_edited == pytest.approx(alike(chains, plain_chains(edited)))
        assert row.near_next == pytest.approx(alike(chains, plain_chains(following)))
    assert got[10].fingerprint == got[20].fingerprint != got[17].fingerprint


def test_odd_rows_each_have_a_result(spark):
    got = edited_fingerprints(corpus(spark, ODD)).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in ODD)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    # The same row twice: same results.
    assert len({tuple(r) for r in got if r.doc_id == 4}) == 1
    assert edited_fingerprints(corpus(spark, [])).collect() == []


def test_length_classes_never_hide_alike_sets(spark):
    sizes = [0, 1, 2, 3, 9, 10, 19, 20, 21, 60, 399, 400, 401]
    sets = spark.createDataFrame([(list(range(n)),) for n in sizes], "s array<int>")
    pairs = sets.select(F.col("s").alias("a")).crossJoin(sets.select(F.col("s").alias("b")))
    for r in pairs.select(F.size("a").alias("m"), F.size("b").alias("n"), likeness(F.col("a"), F.col("b")).alias("found")).collect():
        exact = min(r.m, r.n) / max(r.m, r.n) if r.m or r.n else 1.0
        assert r.found == pytest.approx(exact if exact >= 0.05 else 0.0)
