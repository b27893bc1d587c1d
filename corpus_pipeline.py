"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents left by the stage before and the folder of the
tables, and returns a DataFrame. ``run`` writes every result as Parquet and reads it back, so a
stage starts from files and a lost executor repeats only part of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics.llm import mixing, packing, quality, simhash, toxicity
from panel_analytics.llm.storage import persist

MAX_TOXICITY = 0.7
MIN_QUALITY = 0.3


def _labels(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/labels.parquet")


def _training(docs: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Documents whose labels may be learned from; the others stay free for evaluation."""
    return docs.where(F.crc32(F.col("doc_id").cast("string")) % folds != held_out)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents scored below 0.7 by their nearest labelled examples."""
    index = toxicity.learn_toxicity(_training(docs, 3, 1), _labels(spark, tables))
    return toxicity.score_toxicity(docs, index).where(F.col("score") < MAX_TOXICITY).select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents to which the factorisation machine gives a quality of at least 0.3."""
    known = ("n_chars",)
    machine = quality.learn_quality(_training(docs, 5, 0), _labels(spark, tables), metadata=known)
    return quality.score_quality(docs, machine, metadata=known).where(F.col("score") >= MIN_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group linked by SimHash: 4-word shingles, at most 4 differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Whole documents repeated, kept or left out so that the sources' words follow their weights.

    Documents without words go.
    """
    return mixing.repeat_documents(mixing.mix_sources(docs)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sequences of 2048 tokens, each filled with documents that resemble its first."""
    return packing.pack_documents(docs, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = persist(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
