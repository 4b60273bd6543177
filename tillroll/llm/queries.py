"""The operators applied to a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import divergence, exact_dedup, hmm, html_text, importance, mixing, packing, secrets, simhash, toxicity, vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.mix_amounts(_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document, and whether the selection keeps it."""
    labels = _table(spark, tables_dir, "labels")
    return importance.importance_weights(_table(spark, tables_dir, "documents"), labels)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for white space."""
    return exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return packing.packed(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with its worst sentence."""
    return toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secrets.secret_spans(_table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_texts(_table(spark, tables_dir, "pages"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.similar_vectors(_table(spark, tables_dir, "embeddings"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a hidden Markov model and under word frequencies."""
    return hmm.language_scores(_table(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's word use lies from the others' and from its language's."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))
