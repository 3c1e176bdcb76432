"""One job per corpus operation: each reads a folder's tables whole and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.llm.fingerprints import spliced_fingerprints
from provisio.llm.language import fit_languages, identify_languages
from provisio.llm.line_dedup import remove_repeated_lines
from provisio.llm.near_copies import near_copies
from provisio.llm.near_vectors import near_vectors
from provisio.llm.packing import pack
from provisio.llm.segmentation import sample_segmentations
from provisio.llm.sharding import hilbert_shards
from provisio.llm.store import read_table
from provisio.llm.token_counts import length_histogram
from provisio.llm.top_products import top_products
from provisio.llm.whitening import whitened_vectors


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that occurred before."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, near in language, source and length."""
    docs = read_table(spark, folder, "documents")
    dimensions = {"lang": F.col("lang"), "source": F.col("source"), "length": F.length("text")}
    return hilbert_shards(docs, dimensions, "doc_id", shards=16).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how far an edit of half the text moves them."""
    return spliced_fingerprints(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct random segmentations of each document."""
    return sample_segmentations(read_table(spark, folder, "documents"), samples=2)


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens for every context limit."""
    return length_histogram(read_table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document, and which document of each group stays."""
    return near_copies(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "component_id", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a quarter of them, by key, is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding, by key, with all others."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of all embeddings along their four main directions."""
    return whitened_vectors(read_table(spark, folder, "embeddings"))
