"""The corpus operators applied to whole tables, with production settings.

Each function takes the session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics.llm import (archives, clusters, cover_tree, language, licenses, merkle, mixing, multi_index,
                                 packing, quality, simhash, token_files, toxicity)
from panel_analytics.session import fresh_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def token_file_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back and digest each document's ids."""
    manifest = token_files.write_token_files(
        _table(spark, tables, "documents"), fresh_path(spark, "token-files"), end_id=2)
    return token_files.read_token_files(spark, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Share 150% of all words among the sources, at most two passes over any."""
    return mixing.mix_sources(_table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked by at most four differing bits."""
    groups = simhash.near_duplicate_groups(_table(spark, tables, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives and return what each record says when read back."""
    files = archives.write_archives(_table(spark, tables, "pages"), fresh_path(spark, "archives"))
    return archives.read_archives(spark, files, split_bytes=4 << 20).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def _held_out(folds: int, held: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == held


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language from a model learned on four fifths of them."""
    docs = _table(spark, tables, "documents").withColumn("held_out", _held_out(5, 0))
    model = language.learn_languages(docs.where("not held_out"))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's quality by a machine fitted on labels of four fifths of them."""
    docs = _table(spark, tables, "documents").withColumn("held_out", _held_out(5, 0))
    known = ("n_chars",)
    model = quality.learn_quality(docs.where("not held_out"), _table(spark, tables, "labels"), metadata=known)
    scored = quality.score_quality(docs.select("doc_id", "held_out", "text", *known), model, metadata=known)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's toxicity by labelled examples from two thirds of them."""
    docs = _table(spark, tables, "documents").withColumn("held_out", _held_out(3, 1))
    index = toxicity.learn_toxicity(docs.where("not held_out"), _table(spark, tables, "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "held_out", "text"), index)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def highest_inner_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, exactly."""
    return cover_tree.top_inner_products(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def approximate_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector among all others."""
    return multi_index.nearest_vectors(_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and digest each piece's ids."""
    return packing.pack_documents(_table(spark, tables, "documents"), end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def clustered_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster all vectors around 16 centroids in three rounds, and digest the centroids."""
    found = clusters.cluster_vectors(_table(spark, tables, "embeddings"))
    centroid = F.sha2(F.array_join("centroid", ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """A hash tree over all documents, and whether each one's proof still leads to its root.

    About one document in seven is checked as if its n_chars had changed, which its proof must reveal.
    """
    docs = _table(spark, tables, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    found_chars = F.when(changed, F.col("n_chars").cast("decimal(20,0)") + 1).otherwise(F.col("n_chars"))
    found = merkle.row_digest(*[found_chars if c == "n_chars" else F.col(c) for c in columns])
    manifest = merkle.merkle_manifest(docs, columns, "doc_id", "lang", keep={"found": found})
    checked = manifest.withColumns({
        "proof_sha256": merkle.proof_digest("path"), "folded_root": merkle.folded_root("found", "path")})
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices in all documents: where the base ones stand, all labels, and how strict they are."""
    found = licenses.scan_licenses(_table(spark, tables, "documents").select("doc_id", "text"))
    base = F.filter("places", lambda place: place["base"])
    words = F.transform(base, lambda place: place["word"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(base, lambda place: place["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
