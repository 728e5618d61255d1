"""Small corpora made up for the tests, odd rows included."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, rate string, anchor string"


def corpus(spark, texts, langs=None):
    """Documents with columns whose names clash with those that operators make."""
    rows = [(i, t, (langs or {}).get(i, "en"), "s", len(t or ""), "w", "r", "a") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (4, "same row"), (4, "same row"), (5, "é日本🎉 \x00 x"), (6, "long " * 40_000)]
