"""Jobs over the corpus tables, each a function of (spark, folder).

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrawl.llm import (
    alignment, grades, mixing, near_copies, neighbours, packing, pii, resampling, shards, token_counts,
)
from codetrawl.llm.tables import read_table

# Grades by the labels: junk, well-formed but toxic, clean.
CLEAN = 2


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return shards.assign_shards(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), token_counts.default_vocabulary())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in the training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document goes into a mix of the sources; long ones are up to twice as likely as short ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    length = F.coalesce(F.length("text"), F.lit(0))
    return mixing.mix(docs.withColumn("weight", 1 + length / (length + 1000)), preference="weight")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document."""
    return pii.find_personal_data(read_table(spark, folder, "documents"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copies.near_copy_classes(read_table(spark, folder, "documents")).drop("key")


def grade_model(docs: DataFrame, labels: DataFrame) -> grades.GradeModel:
    """A model of the labelled grades: 0 junk, 1 toxic, 2 clean."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, CLEAN)
    return grades.fit(grades.rated_features(docs, labels.select("doc_id", grade.alias("grade"))))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = grade_model(docs, read_table(spark, folder, "labels"))
    return (grades.grade_documents(docs, model, CLEAN).drop("text")
            .withColumn("kept", F.col("tail_probability") >= 0.5))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    aligned = alignment.align_tokens(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for their likeness to the benchmark's texts."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return resampling.resample(docs, target).drop("n_words")
