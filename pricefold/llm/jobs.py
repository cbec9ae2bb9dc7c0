"""Runnable text jobs: each takes (spark, folder) and returns a DataFrame.
The folder holds documents, labels, benchmark and pages as <name>.parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricefold.llm.contexttree import context_tree_scores
from pricefold.llm.decontaminate import contamination
from pricefold.llm.exactdedup import exact_duplicates
from pricefold.llm.license import license_matches
from pricefold.llm.maintext import extract_main_text
from pricefold.llm.neardedup import near_duplicates
from pricefold.llm.packing import packed_sequences
from pricefold.llm.pieces import token_digests
from pricefold.llm.quality import quality_scores
from pricefold.llm.repeats import repeated_passages
from pricefold.llm.resampling import importance_sample
from pricefold.llm.tokenalign import aligned_tokens
from pricefold.llm.toxicity import toxicity_scores
from pricefold.sources.tables import read_table


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the near-duplicate component it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the benchmark items and words found in it."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the first one that has the same text."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score; every fourth document, by the checksum
    of its doc_id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Each document's token count and digests of its token ids and of the text
    decoded from them.  The model defaults to the one in TOKENIZER_DIR."""
    return token_digests(read_table(spark, folder, "documents"), model_path or default_model())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, and whether it is good enough to keep."""
    scores = quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scores.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with earlier ones, and where they stand."""
    return repeated_passages(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence notices in documents."""
    return license_matches(read_table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """All documents as packed token sequences."""
    return packed_sequences(read_table(spark, folder, "documents"), model_path or default_model())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability under a context-tree model and under
    single-token counts; every tenth document, by the checksum of its doc_id, is
    held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = context_tree_scores(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the
    benchmark texts, with the weight and score of every document."""
    return importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def aligned_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the token ids of the byte-level and the SentencePiece tokenizer in
    TOKENIZER_DIR line up in each document."""
    return aligned_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), default_model())
