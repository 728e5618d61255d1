"""The corpus pipeline from documents to mixed training text, over a small folder of made-up tables."""

import random

import corpus_pipeline
from tests.llm.rows import SCHEMA

WORDS = {"en": "the of and to in is that with as for on by this which from they have".split(),
         "fr": "le la les des une est dans pour que qui sur avec pas plus être cette".split()}


def _sentence(rng, lang, length=60):
    return " ".join(rng.choice(WORDS[lang]) if rng.random() < 0.5 else "".join(rng.choices("aeinrstlou", k=rng.randint(3, 8))) for _ in range(length)) + "."


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(5)
    langs = ["en" if i % 3 else "fr" for i in range(400)]
    # Every tenth document is made-up rubbish and labelled so.
    texts = ["%$# " * 60 + "buy " * 40 if i % 10 == 0 else _sentence(rng, lang) for i, lang in enumerate(langs)]
    passage = _sentence(rng, "en", 30)
    texts[11] = texts[12]
    texts[13] += " " + passage
    texts[14] += " Write to jane.doe@example.com today."
    texts[15] = None
    docs = [(i, t, lang, "s", len(t or ""), "w", "r", "a") for i, (t, lang) in enumerate(zip(texts, langs))]
    folder = str(tmp_path)
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 != 0), 0) for i in range(0, 400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert not any(i % 10 == 0 for i in kept)
    assert 11 in kept and 12 not in kept
    assert 13 not in kept
    assert "jane.doe@example.com" not in kept.get(14, "")
    assert len(kept) > 200
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "quality classifier"
