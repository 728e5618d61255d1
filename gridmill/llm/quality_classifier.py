"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root to a
node is a rule, a conjunction such as ``symbols > 0.4 and repeats <= 0.1``. A
logistic regression with an L1 penalty then picks the few rules that matter.
The picked rules are compiled into one Spark column expression, so scoring is a
single pass inside Spark and needs no model object.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.tables import table
from gridmill.runtime import new_run_folder, write_and_reload

# Rules are fitted on at most this many labelled documents, chosen by a hash of the id.
SAMPLE_ROWS = 20_000
TREES = 8
DEPTH = 3
PENALTY = 0.0003
ACCEPT = 0.3

# All but the first are counts per word.
STATISTICS = ("words", "lines", "length", "symbols", "marks", "capitals", "numbers", "repeats")


def statistics(text: Column) -> Column:
    """Whole-text statistics as one struct; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    length = F.octet_length(text)
    count = lambda c: length - F.octet_length(F.replace(text, F.lit(c), F.lit("")))
    matches = lambda pattern: F.regexp_count(text, F.lit(pattern))
    counts = F.struct(
        count(" ").alias("blanks"), count("\n").alias("breaks"), F.length(text).alias("length"),
        matches(r"[#*$%&|<>{}\[\]~^=_\\]").alias("symbols"),
        matches(r"[!?]").alias("marks"),
        matches(r"[A-Z]{2,}").alias("capitals"),
        matches(r"[0-9]+").alias("numbers"),
        matches(r"\s(\S++)\s\1(?!\S)").alias("repeats"))

    def per_word(n: Column) -> Column:
        words = n.blanks + n.breaks + 1
        return F.struct(words.cast("double").alias("words"), ((n.breaks + 1) / words).alias("lines"),
                        *[(n[c] / words).alias(c) for c in ("length", "symbols", "marks", "capitals", "numbers", "repeats")])

    # Bound to a lambda's variable, each count is taken once.
    return F.transform(F.array(counts), per_word)[0]


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is above, bound) tests with its weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, value: Callable[[str], Column]) -> Column:
        return reduce(Column.__and__, [value(s) > b if above else value(s) <= b for s, above, b in self.tests])


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and a constant."""

    rules: tuple[Rule, ...]
    constant: float

    def score(self, text: Column) -> Column:
        """Chance that a text is good, from 0 to 1.

        The statistics are bound to a lambda's variable, so that each is taken
        once per text however many rules test it and wherever the optimizer
        moves the expression.
        """
        def of(measured: Column) -> Column:
            fired = [F.when(r.holds(measured.getField), r.weight).otherwise(0.0) for r in self.rules]
            return 1 / (1 + F.exp(-reduce(Column.__add__, fired, F.lit(self.constant))))

        return F.transform(F.array(statistics(text)), of)[0]


def tree_rules(printed: str, names: tuple[str, ...]) -> list[tuple[tuple[str, bool, float], ...]]:
    """The conjunction that leads to every node below the root, from a tree's printed form."""
    found, path = [], []
    for line in printed.splitlines():
        if test := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(test[1])
            path = [(d, t) for d, t in path if d < depth] + [(depth, (names[int(test[2])], test[3] == ">", float(test[4])))]
            found.append(tuple(t for _, t in path))
    return found


def fit(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleModel:
    """Fit rules on rows (text, label), the label being 0 or 1.

    With no rows or a single label there is nothing to tell apart: the model is
    then the share of label 1, smoothed by one row of each label.
    """
    rows = labelled.select(statistics(F.col("text")).alias("s"), F.col("label").cast("double").alias("label"))
    # The sample is small; in one partition each of the many short training steps is one task.
    folder = new_run_folder(labelled.sparkSession, "quality_classifier")
    rows = write_and_reload(rows.select("s.*", "label"), f"{folder}/sample").coalesce(1).cache()
    try:
        count, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if not 0 < good < count:
            return RuleModel((), math.log((good + 1) / (count - good + 1)))
        forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=trees, maxDepth=depth,
                                        featureSubsetStrategy="0.7", seed=7)
        grown = forest.fit(VectorAssembler(inputCols=list(STATISTICS), outputCol="x").transform(rows)).trees
        paths = dict.fromkeys(path for tree in grown for path in tree_rules(tree.toDebugString, STATISTICS))
        rules = [Rule(path) for path in paths]
        names = [f"rule{i}" for i in range(len(rules))]
        fired = rows.select("label", *[r.holds(F.col).cast("double").alias(n) for n, r in zip(names, rules)])
        lasso = LogisticRegression(featuresCol="x", labelCol="label", elasticNetParam=1.0, regParam=penalty,
                                   standardization=False, maxIter=25)
        line = lasso.fit(VectorAssembler(inputCols=names, outputCol="x").transform(fired))
        weights = line.coefficients.toArray().tolist()
        return RuleModel(tuple(Rule(r.tests, w) for r, w in zip(rules, weights) if w), line.intercept)
    finally:
        rows.unpersist()


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that models never learn from; a null id counts as the text ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fit on documents (doc_id, text) that ``labels`` (doc_id, quality) marks and that are not held out.

    At most ``sample_rows`` labels are drawn first, by a hash of the id. They
    are few by that bound, so they are broadcast and only their texts are measured.
    """
    drawn = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    return fit(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def score_documents(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    Only the text enters a score; empty and null texts get one like any other.
    Repeated rows are each scored, an empty table gives no rows.
    """
    score = learn(docs, labels).score(F.col("text"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= accept).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """``docs`` without the rows that score below ``accept``; all columns stay as they are."""
    return docs.filter(learn(docs, labels).score(F.col("text")) >= accept)


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
