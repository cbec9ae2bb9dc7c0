"""From raw documents to training tokens, stage by stage.

Each stage is a function of (spark, docs, folder) that returns the documents it
keeps, with their columns unchanged; the last one returns their tokens.  Stages
are written to the shared folder and read again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricefold.llm.decontaminate import drop_contaminated
from pricefold.llm.exactdedup import drop_exact_duplicates
from pricefold.llm.jobs import default_model
from pricefold.llm.neardedup import drop_near_duplicates
from pricefold.llm.pieces import encode_documents
from pricefold.llm.quality import drop_low_quality
from pricefold.session import stage_table
from pricefold.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids and the text decoded from them."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_first_copies),
    ("near duplicates", keep_distinct),
    ("benchmark passages", keep_uncontaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
