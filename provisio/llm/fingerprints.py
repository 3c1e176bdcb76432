"""Order MinHash fingerprints of texts, by DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provisio.llm.store import stored

HASHES = 32
# Thai to Tibetan, Burmese, Khmer, kana and Chinese are written without spaces.
_UNSPACED = r"([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}])"
_PLACE_BITS = 24
# Quantiles of the keys that decide how documents are dealt into slices, at any number of documents.
_RANGES = 1000


def order_minhash(texts: DataFrame, ids: list[str], text: str, width: int = 1) -> DataFrame:
    """``ids`` and ``sketch``, an array of ``HASHES`` numbers, for each row of ``texts``.

    Elements are the runs of ``width`` words of the whole text, numbered when they repeat; in scripts
    without spaces each character is a word. For each hash function the smallest element of each of two random halves of all elements is taken; the
    two are put in their order in the text and hashed together. Texts agree in a number only if
    they share both elements in the same order, so sketches react to moved passages as edit
    distance does (after Marçais et al., Bioinformatics 35, 2019).

    ``ids`` must name each row. Work stays in the partitions of ``texts`` if those were dealt by
    some of ``ids``. A null text counts as empty, and a text of fewer words is one element.
    """
    spaced = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _UNSPACED, " $1 "))
    words = F.transform(F.split(spaced, r"\s+"), lambda word: F.xxhash64(word))
    table = texts.select(*ids, words.alias("words"))
    count = F.greatest(F.size("words") - (width - 1), F.lit(1))
    runs = F.transform(F.slice("words", 1, count), lambda word, at: F.xxhash64(word, *(F.get("words", at + i) for i in range(1, width))))
    elements = table.select(*ids, F.shiftright(count, _PLACE_BITS).alias("scale"), F.posexplode(runs).alias("place", "run"))
    number = F.row_number().over(Window.partitionBy(*ids, "run").orderBy("place"))
    numbered = elements.select(*ids, F.xxhash64("run", number).alias("element"), F.floor(F.col("place") / (F.col("scale") + 1)).alias("place"))

    low_bits = (1 << _PLACE_BITS) - 1

    def smallest(i: int, half: int) -> Column:
        value = F.xxhash64("element", F.lit(i))
        ranked = value.bitwiseAND(~low_bits).bitwiseOR(F.col("place"))
        return F.min(F.when(F.shiftright("element", i).bitwiseAND(1) == half, ranked)).alias(f"h{i}_{half}")

    minima = numbered.groupBy(*ids).agg(*(smallest(i, half) for i in range(HASHES) for half in (0, 1)))

    def joined(i: int) -> Column:
        a, b = F.col(f"h{i}_0"), F.col(f"h{i}_1")
        first = F.coalesce(a.bitwiseAND(low_bits) <= b.bitwiseAND(low_bits), F.lit(True))
        a, b = F.shiftright(a, _PLACE_BITS), F.shiftright(b, _PLACE_BITS)
        return F.when(first, F.xxhash64(a, F.lit(0), b)).otherwise(F.xxhash64(b, F.lit(1), a)).bitwiseAND(0xFFFFFFFF)

    return minima.select(*ids, F.array(*(joined(i) for i in range(HASHES))).alias("sketch"))


def fingerprint(sketch: Column | str) -> Column:
    """A sketch as text, eight hexadecimal digits a number."""
    return F.array_join(F.transform(sketch, lambda value: F.lpad(F.hex(value), 8, "0")), "")


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of equal numbers in two sketches, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(HASHES))


def _slice(edges: list[int], slices: int) -> Column:
    """The slice of a row, from 0 to ``slices - 1``, by falling ``key`` and then falling ``version``.

    ``edges`` are quantiles of the keys. Between two of them a key is placed by its distance, and
    rows of a key that fills several ranges are placed by their version, a hash.
    """
    falling = F.array(*map(F.lit, sorted(edges, reverse=True))).cast("array<bigint>")
    above = F.size(F.filter(falling, lambda edge: edge > F.col("key")))
    equal = F.size(F.filter(falling, lambda edge: edge == F.col("key")))
    upper, lower = F.get(falling, above - 1).cast("double"), F.get(falling, above).cast("double")
    inside = F.coalesce(F.try_divide(upper - F.col("key").cast("double"), upper - lower), F.lit(0.0))
    among = F.greatest(equal - 1, F.lit(0)) * (F.lit(0.5) - F.col("version") / F.lit(2.0**64))
    return F.least(F.floor((above + inside + among) * F.lit(slices / (len(edges) + 1))), F.lit(slices - 1)).cast("int")


def spliced_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", slice_chars: int = 4_000_000) -> DataFrame:
    """How fingerprints of all documents react when the second half of a text is replaced.

    The last half of each text gives way to the beginning of the next document by descending key,
    after the last to that of the first. Returns the key, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to the
    edited text and to the next document.

    Documents are dealt into slices of about ``slice_chars`` characters by key. Each slice also gets
    the document that follows its last, so all else is done within slices after one shuffle. Null
    texts count as empty, null keys come last, and equal keys are ordered by their texts' hashes. An
    empty table has no result.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    steps = [i / _RANGES for i in range(_RANGES + 1)]
    about = rows.agg(F.sum(F.length("text")).alias("chars"), F.percentile_approx("key", F.lit(steps), 100 * _RANGES).alias("edges")).first()
    slices = max(1, round((about["chars"] or 0) / slice_chars))
    rows = rows.withColumn("slice", F.when(F.col("key").isNull(), slices).otherwise(_slice(about["edges"] or [], slices)))

    # One row a slice: which document comes first in it, and which slice comes before. Slices are
    # looked at in groups, of which there are at most as many as ranges.
    order = F.struct(F.col("key").isNotNull().alias("known"), "key", "version")
    heads = stored(rows.groupBy("slice").agg(F.max(order).alias("head"))).withColumn("group", F.expr(f"slice div {1 + slices // _RANGES}"))
    groups = heads.groupBy("group").agg(F.max("slice").alias("last"))
    earlier = F.coalesce(F.lag("last").over(Window.orderBy("group")), F.max("last").over(Window.partitionBy()))
    heads = heads.withColumn("before", F.lag("slice").over(Window.partitionBy("group").orderBy("slice")))
    # Stored, so that Spark knows its size and broadcasts it only while it is small.
    heads = stored(heads.join(groups.select("group", earlier.alias("earlier")), "group")
                   .select("head.key", "head.version", F.coalesce("before", "earlier").alias("slice")))
    same = rows["key"].eqNullSafe(heads["key"]) & (rows["version"] == heads["version"])
    extra = rows.join(heads, same).select(rows["key"], "text", rows["version"], heads["slice"], F.lit(True).alias("extra"))
    dealt = rows.select("key", "text", "version", "slice", F.lit(False).alias("extra")).unionByName(extra)
    dealt = dealt.repartitionById(slices + 1, F.col("slice"))

    turn = Window.partitionBy("slice").orderBy("extra", F.desc_nulls_last("key"), F.desc("version"))
    edited = F.expr("concat(left(text, length(text) - length(text) div 2), left(next, length(text) div 2))")
    dealt = (dealt.withColumns({"next": F.lead("text").over(turn), "turn": F.row_number().over(turn)})
             .withColumn("edited", F.when(~F.col("extra"), edited)))
    texts = dealt.select("slice", F.posexplode(F.array("text", "edited")).alias("kind", "text"), "turn").where("text is not null")
    sketches = order_minhash(texts.select("slice", (F.col("turn") * 2 + F.col("kind")).alias("unit"), "text"), ["slice", "unit"], "text")
    pairs = (sketches.groupBy("slice", F.shiftright("unit", 1).alias("turn"))
             .agg(*(F.max(F.when(F.col("unit") % 2 == kind, F.col("sketch"))).alias(name) for kind, name in ((0, "own"), (1, "other"))))
             .withColumn("following", F.lead("own").over(Window.partitionBy("slice").orderBy("turn"))))
    described = dealt.where("not extra").select(
        "slice", "turn", F.col("key").alias(key), F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    return described.join(pairs, ["slice", "turn"]).select(
        key, "n_chars", "edited_sha256", fingerprint("own").alias("fingerprint"), fingerprint("other").alias("edited_fingerprint"),
        likeness("own", "other").alias("near_edited"), likeness("own", "following").alias("near_next"))
