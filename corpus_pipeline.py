"""From raw documents to packed training sequences, in four stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.llm.language import UNDETERMINED, fit_languages, identify_languages
from provisio.llm.line_dedup import remove_repeated_lines
from provisio.llm.near_copies import near_copies
from provisio.llm.packing import pack
from provisio.llm.store import read_table, stored


def _apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with column names that no result has, and the new name of each."""
    private = {name: f"document_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*private.values()), private


def _restored(docs: DataFrame, private: dict[str, str]) -> DataFrame:
    return docs.select(*(F.col(name).alias(own) for own, name in private.items()))


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is more likely in one of the labelled languages than in all others."""
    rows, private = _apart(docs)
    found = identify_languages(rows, fit_languages(docs), private["text"])
    return _restored(found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5)), private)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occurred in earlier ones; ``n_chars``, if there, follows the text."""
    rows, private = _apart(docs)
    cleaned = _restored(remove_repeated_lines(rows, private["doc_id"], private["text"]), private)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    rows, private = _apart(docs)
    return _restored(near_copies(rows, private["doc_id"], private["text"]).where("kept"), private)


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 token ids."""
    return pack(docs)


STAGES = [
    ("language", in_known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each works on what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
