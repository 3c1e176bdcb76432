"""Comparing all members of a bucket with each other in pieces of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.llm.store import stored


def tiled(members: DataFrame, rows: int, megabytes: float | None = None) -> DataFrame:
    """Deal ``members(bucket, node, ...)`` into tiles, so that any two of a bucket meet in one tile.

    A bucket is cut into parts of about ``rows`` members, or of ``megabytes`` by the column
    ``bytes``; tile ``(bucket, low, high)`` holds two of its parts, or one part where they are
    equal. ``part`` tells on which side a row is: in a tile of two parts, compare across only.
    Buckets with one member have no tile, and of buckets with the same members one is kept.
    """
    size = F.count(F.lit(1))
    load = size / rows if megabytes is None else F.greatest(size / rows, F.sum("bytes") / (megabytes * 1e6))
    buckets = (members.groupBy("bucket")
               .agg(size.alias("size"), F.ceil(load).cast("int").alias("parts"), F.min("node").alias("first"),
                    F.bit_xor(F.xxhash64("node")).alias("mark"))
               .where("size > 1")
               .groupBy("size", "first", "mark").agg(F.min_by("parts", "bucket").alias("parts"), F.min("bucket").alias("bucket")))
    dealt = (members.join(stored(buckets.select("bucket", "parts")), "bucket")
             .withColumn("part", F.pmod(F.xxhash64("node", "bucket"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return (dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("parts", "other"))
