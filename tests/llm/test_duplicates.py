import hashlib
import random

import pytest
import xxhash

from gridmill.llm.repeated_text import removal_report
from gridmill.llm.simhash import cheapest_count, near_duplicates, near_prints, one_of_each_group
from tests.llm.rows import ODD, corpus


def _print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all_pairs(spark):
    chance = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(chance.choices(words, k=120)) for _ in range(12)]
    for text in texts[:8]:
        for _ in range(3):
            changed = text.split()
            changed[chance.randrange(120)] = "other"
            texts.append(" ".join(changed))
    rows = list(enumerate(texts, 10)) + ODD
    prints = {(i, t): _print(t) for i, t in rows}
    root = {p: p for p in prints.values()}

    def find(p):
        return p if root[p] == p else find(root[p])

    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= 4:
                root[find(a)] = find(b)
    want = sorted((str(i), f"{p:016x}", min(j for (j, _), q in prints.items() if j is not None and find(q) == find(p)))
                  for (i, t), p in prints.items() for _ in range(rows.count((i, t))) if i is not None)
    got = near_duplicates(corpus(spark, rows)).collect()
    assert len(got) == len(rows)
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got if r.doc_id is not None) == want
    assert len({w[2] for w in want}) < len({w[1] for w in want})

    docs = corpus(spark, rows)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({w[2] for w in want})


@pytest.mark.parametrize("segment_count", [None, 2, 3, 4])
def test_any_number_of_segments_finds_the_same_pairs(spark, segment_count):
    chance = random.Random(3)
    prints = [chance.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << bit for bit in chance.sample(range(64), chance.randint(1, 4))) for p in prints for _ in range(3)]
    signed = [(i, p - (p >> 63 << 64)) for i, p in enumerate(dict.fromkeys(prints))]
    want = {frozenset((a, b)) for a, p in signed for b, q in signed if a < b and ((p ^ q) & (1 << 64) - 1).bit_count() <= 3}
    found = near_prints(spark.createDataFrame(signed, "id long, print long"), 3, segment_count).collect()
    assert {frozenset(pair) for pair in found} == want and want


def test_large_tables_take_fewer_segments():
    assert [cheapest_count(prints, 4) for prints in (1_000, 1_000_000, 1_000_000_000)] == [5, 3, 2]
    assert cheapest_count(10, 0) == 1


def test_empty_tables(spark):
    assert near_duplicates(corpus(spark, [])).count() == 0
    assert removal_report(corpus(spark, [])).count() == 0


def _removed(rows, width=100):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - width + 1):
            string = data[start : start + width]
            if string in seen:
                gone[start : start + width] = b"\1" * width
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), hashlib.sha256(kept).hexdigest())
    return out


def test_removed_bytes_equal_trying_every_string(spark):
    chance = random.Random(5)
    base = ["".join(chance.choices("abé ", k=chance.randint(150, 400))) for _ in range(5)]
    rows = [(100, "x" * 300), (101, "x" * 150), (102, "ab" * 200), (103, ""), (104, None), (105, base[0]), (106, base[0])]
    for i in range(50):
        cuts = [(t := chance.choice(base))[chance.randint(0, 100) : chance.randint(100, len(t))] for _ in range(chance.randint(0, 4))]
        rows.append((i, "-".join(c + "".join(chance.choices("abc", k=9)) for c in cuts)))
    want = _removed(rows)
    # With three contexts to a shard, anchors are split and merged again.
    for options in ({}, {"shard_contexts": 3}):
        assert {r.doc_id: tuple(r)[1:5] for r in removal_report(corpus(spark, rows), **options).collect()} == want


def test_equal_rows_are_one_document(spark):
    text = "".join(random.Random(2).choices("abcdef ", k=300))
    assert [r.n_removed for r in removal_report(corpus(spark, [(1, text), (1, text)])).collect()] == [0, 0]
