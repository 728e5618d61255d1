import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmill.llm import decontamination, domain_mixing, language_model, quality_classifier
from gridmill.llm.slabs import slabs
from tests.llm.rows import ODD, corpus

SYLLABLES = {"en": "th er ing the an on".split(), "de": "sch ung ein ver ich ä".split(), "fr": "eau é ou que re le".split()}


def _prose(chance, lang, words=60):
    return " ".join("".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 4))) for _ in range(words))


def _documents(count=240):
    chance = random.Random(7)
    langs = {i: list(SYLLABLES)[i % 3] for i in range(100, 100 + count)}
    return [(i, _prose(chance, lang)) for i, lang in langs.items()], langs


def test_languages_of_held_out_texts(spark):
    rows, langs = _documents()
    docs = corpus(spark, rows + ODD, langs)
    training = docs.filter(~quality_classifier.held_out(F.col("doc_id")) & (F.col("doc_id") >= 100))
    got = language_model.identify(docs, training).collect()
    assert len(got) == len(rows) + len(ODD)
    assert all(r.lang_pred == langs[r.doc_id] and 0 < r.score <= 1 for r in got if r.held_out and r.doc_id in langs)
    assert all(r.lang_pred == "und" for r in got if r.doc_id in (1, 2, 3))
    assert {r.lang_pred for r in language_model.identify(docs, training.limit(0)).collect()} == {"und"}


def _chance(texts, context, byte):
    """Chance of a byte after a context by escape method C, counted anew for every call."""
    shorter = _chance(texts, context[1:], byte) if context else 1 / 256
    after = [t[i + len(context)] for t in texts for i in range(2 - len(context), len(t) - len(context)) if t[i : i + len(context)] == context]
    kinds = set(after)
    if byte in kinds:
        return after.count(byte) / (len(after) + len(kinds))
    if not kinds:
        return shorter
    left = 1 - sum(_chance(texts, context[1:], k) if context else 1 / 256 for k in kinds)
    return len(kinds) / (len(after) + len(kinds)) * shorter / left


def test_code_lengths_equal_plain_counting():
    texts = ["abracadabra é", "cab ÿ Abba", "", "b"]
    slab_of = lambda rows: next(slabs(pa.array(rows)))
    tree = language_model.ContextTree(*np.unique(language_model.contexts(slab_of(texts)), return_counts=True))
    padded = [b"\0\0" + t.lower().encode() for t in texts]
    asked = ["abba", "é日 cab", "", "zz"]
    want = [-sum(np.log2(_chance(padded, t[i - 2 : i], t[i])) for i in range(2, len(t))) for t in (b"\0\0" + a.encode() for a in asked)]
    assert np.allclose(language_model.LanguageModel({"x": tree}).lengths(slab_of(asked))[:, 0], want)


def test_quality_of_held_out_texts(spark):
    rows, langs = _documents()
    shouted = {i for i, _ in rows if i % 4 == 0}
    rows = [(i, t.upper().replace(" ", "!! ") if i in shouted else t) for i, t in rows]
    docs = corpus(spark, rows + ODD, langs)
    labels = spark.createDataFrame([(i, int(i not in shouted)) for i, _ in rows], "doc_id long, quality int")
    got = quality_classifier.score_documents(docs, labels).collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.doc_id not in shouted) for r in got if r.held_out and (r.doc_id or 0) >= 100)
    kept = quality_classifier.keep_good(docs, labels)
    assert kept.columns == docs.columns and not shouted & {r.doc_id for r in kept.collect()}
    # Without labels there is nothing to tell apart.
    assert {r.score for r in quality_classifier.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_edited_benchmark_passages_are_found(spark):
    chance = random.Random(4)
    items = [(i, _prose(chance, "en", chance.randint(15, 50))) for i in range(30)]
    rows = []
    for i, text in items:
        words = text.split()
        for _ in range(len(words) // 10):
            words[chance.randrange(len(words))] = "changed"
        rows += [(100 + i, f"{_prose(chance, 'de')} {text.upper()}, {_prose(chance, 'de')}"),
                 (200 + i, f"{_prose(chance, 'de')} {' '.join(words)} {_prose(chance, 'de')}"), (300 + i, _prose(chance, "fr"))]
    docs = corpus(spark, rows + ODD)
    benchmark = spark.createDataFrame(items + [(90, None), (91, "")], "item_id long, text string")
    # Blocks of items must not change the result.
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_contamination(docs, benchmark, block_items=16).collect()}
    assert set(found) == {(base + i, i) for i, _ in items for base in (100, 200)}
    assert all(found[100 + i, i] == 0 for i, _ in items)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == 30 + len(ODD)


def test_mixture_meets_its_targets(spark):
    rows, langs = _documents(600)
    rows = [(i, t) for i, t in rows if langs[i] == "en" or i % 4 == 0]
    docs = corpus(spark, rows + ODD[:6], langs)
    targets = {"en": 0.5, "de": 0.3, "fr": 0.2}
    got = domain_mixing.mix_documents(docs, targets=targets).collect()
    total = sum(r.tokens * r.rate for r in got)
    for lang, share in targets.items():
        assert abs(sum(r.tokens * r.rate for r in got if langs.get(r.doc_id) == lang) / total - share) < 0.05
    assert all(r.rate >= 0 and abs(r.repeats - r.rate) < 1 for r in got) and len(got) == len(rows) + 6
    mixed = domain_mixing.apply_mixture(docs, targets=targets)
    assert all(r.repeats > 0 for r in mixed.collect()) and domain_mixing.mix_documents(corpus(spark, [])).count() == 0


def test_rare_domains_leave_the_others_apart(spark):
    rows, langs = _documents(600)
    # Signs that all languages share, each rarely, tell nothing.
    rows = [(i, f'{t} ()+-@="9') for i, t in rows]
    # Made-up texts: one language of a single document, one of two.
    rare = {10: ("pl", "zażółć gęślą jaźń " * 5), 11: ("th", "ภาษาไทย " * 9), 12: ("th", "x")}
    docs = corpus(spark, rows + [(i, t) for i, (_, t) in rare.items()], langs | {i: lang for i, (lang, _) in rare.items()})
    got = domain_mixing.mix_documents(docs, targets={"en": 0.5, "de": 0.3, "fr": 0.2}).collect()
    assert sum(r.domain == langs.get(r.doc_id) for r in got) > 0.95 * len(rows)
    total = sum(r.tokens * r.rate for r in got)
    assert abs(sum(r.tokens * r.rate for r in got if langs.get(r.doc_id) == "en") / total - 0.5) < 0.05


def test_many_domains_are_told_apart_by_their_words(spark):
    """Twenty made-up topics in one language: nine words in ten are common to all, and so are the letters."""
    chance = random.Random(11)
    word = lambda: "".join(chance.choices("abcdefghijklmnop", k=6))
    common = [word() for _ in range(500)]
    topics = {f"topic{t}": [word() for _ in range(40)] for t in range(20)}
    names = {i: f"topic{chance.randrange(20) if i % 3 else i % 20}" for i in range(100, 2100)}
    rows = [(i, " ".join(chance.choice(topics[name] if chance.random() < 0.1 else common) for _ in range(80))) for i, name in names.items()]
    known = {i: name for i, name in names.items() if i % 2}
    docs = corpus(spark, rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, F.lit(list(known.values()))[
        F.array_position(F.lit(list(known)), F.col("doc_id").cast("int")).cast("int") - 1]))
    targets = {name: 1 + t % 3 for t, name in enumerate(topics)}
    targets = {name: weight / sum(targets.values()) for name, weight in targets.items()}
    got = domain_mixing.mix_documents(docs, targets=targets).collect()
    unseen = [r.domain == names[r.doc_id] for r in got if r.doc_id not in known]
    assert len(got) == len(rows) and sum(unseen) > 0.97 * len(unseen)
    total = sum(r.tokens * r.rate for r in got)
    for name, share in targets.items():
        assert abs(sum(r.tokens * r.rate for r in got if names[r.doc_id] == name) / total - share) < 0.01


def _plain_edits(item, text):
    """Fewest word edits between an item and any stretch of a text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (word != other)))
    return min(row)


@pytest.mark.parametrize("kind", ["change", "insert", "delete", "mixed"])
def test_edited_passages_are_found(kind):
    """Items of 15 to 120 made-up words, with as many edits as allowed, inside other text."""
    rng = random.Random(kind)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = [[word() for _ in range(rng.randint(15, 120))] for _ in range(250)]
    texts = []
    for item in items:
        text = list(item)
        for place in sorted(rng.sample(range(len(item)), len(item) // 5), reverse=True):
            how = kind if kind != "mixed" else rng.choice(["change", "insert", "delete"])
            text[place : place + (how != "insert")] = [] if how == "delete" else [word()]
        texts.append([word() for _ in range(30)] + text + [word() for _ in range(30)])
    block = decontamination.Items(list(range(len(items))), [" ".join(item) for item in items])
    found = 0
    for number, (item, text) in enumerate(zip(items, texts)):
        exact = _plain_edits(item, text)
        assert exact <= len(item) // 5
        best = {}
        for slab in slabs(pa.array([" ".join(text)])):
            best.update(block.matches(slab))
        assert best.get((0, number), exact) == exact
        found += (0, number) in best
    assert found >= 0.99 * len(items)


def test_short_items_are_left_out():
    assert decontamination.Items([1, 2], ["just the answer", "one two three four five"]).ids == [2]
