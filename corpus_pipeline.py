"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)``, ``folder`` holding the tables
``documents``, ``labels`` and ``benchmark``, and returns the documents that go on.
All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmill.llm.decontamination import drop_contaminated
from gridmill.llm.domain_mixing import apply_mixture
from gridmill.llm.personal_data import mask_documents
from gridmill.llm.quality_classifier import keep_good
from gridmill.llm.simhash import one_of_each_group
from gridmill.llm.tables import table
from gridmill.runtime import new_run_folder, write_and_reload


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_documents(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Weigh the languages against each other; adds how often each document is to be read."""
    return apply_mixture(docs)


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written and read again by the next."""
    out = new_run_folder(spark, "corpus_pipeline")
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(stage(spark, docs, folder), f"{out}/stage{number}")
    return docs
