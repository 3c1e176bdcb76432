"""Validation of a PD model: discrimination, calibration and stability.

All metrics take a scored frame with a PD column and a 0/1 label column and
return one-row (or small) DataFrames; every pass is an aggregation or a
distributed prefix sum, never a collect of the scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio import config as C
from provisio.functions.columns import psi_status
from provisio.operators.ordered import prefix_sums


def _score_counts(scored: DataFrame, pd_col: str, label: str) -> DataFrame:
    # One row per distinct PD with its defaulter and non-defaulter counts.
    return (scored.filter(F.col(pd_col).isNotNull() & F.col(label).isin(0, 1))
            .groupBy(F.col(pd_col).alias("S"))
            .agg(F.count_if(F.col(label) == 1).alias("POS"), F.count_if(F.col(label) == 0).alias("NEG")))


def auc_gini(scored: DataFrame, pd_col: str = "PD", label: str = C.LABEL) -> DataFrame:
    """Exact ROC AUC (ties count one half) and Gini = 2·AUC − 1.

    AUC = Σ_s pos_s·(neg_below_s + neg_s/2) / (P·N) over distinct scores s,
    with neg_below from a distributed prefix sum. NULL when a class is empty.
    """
    counts = _score_counts(scored, pd_col, label)
    ranked = prefix_sums(counts, "S", ["NEG"])
    agg = ranked.agg(
        F.sum("POS").alias("N_POS"), F.sum("NEG").alias("N_NEG"),
        F.sum(F.col("POS").cast("double") * (F.col("CUM_NEG") - F.col("NEG") + F.col("NEG") / 2.0)).alias("U"))
    return _auc_row(agg)


def _auc_row(agg: DataFrame) -> DataFrame:
    n_pos = F.coalesce(F.col("N_POS"), F.lit(0)).cast("bigint")
    n_neg = F.coalesce(F.col("N_NEG"), F.lit(0)).cast("bigint")
    auc = F.when((n_pos > 0) & (n_neg > 0), F.col("U") / (n_pos.cast("double") * n_neg.cast("double")))
    return agg.select(n_pos.alias("N_POS"), n_neg.alias("N_NEG"), auc.alias("AUC")).select(
        "N_POS", "N_NEG", "AUC", (F.lit(2.0) * F.col("AUC") - F.lit(1.0)).alias("GINI"))


def approx_auc(scored: DataFrame, pd_col: str = "PD", label: str = C.LABEL, bins: int = 100_000) -> DataFrame:
    """AUC from scores rounded into ``bins`` equal bins of [0, 1].

    Scores in one bin count as tied, so the error is at most the share of
    (defaulter, non-defaulter) pairs falling in a common bin, which is tiny for
    100,000 bins. The per-bin table has at most ``bins`` rows.
    """
    b = F.least(F.greatest(F.floor(F.col(pd_col) * bins), F.lit(0)), F.lit(bins - 1)).cast("bigint")
    binned = scored.withColumn("_bin", b)
    counts = _score_counts(binned, "_bin", label)
    ranked = prefix_sums(counts, "S", ["NEG"], ranges=64)
    agg = ranked.agg(
        F.sum("POS").alias("N_POS"), F.sum("NEG").alias("N_NEG"),
        F.sum(F.col("POS").cast("double") * (F.col("CUM_NEG") - F.col("NEG") + F.col("NEG") / 2.0)).alias("U"))
    return _auc_row(agg)


def brier(scored: DataFrame, pd_col: str = "PD", label: str = C.LABEL) -> DataFrame:
    """Unweighted mean of (PD − label)²; NULL when there are no rows."""
    return scored.agg(F.count(F.lit(1)).alias("N_TEST"),
                      F.avg(F.pow(F.col(pd_col) - F.col(label), 2)).alias("BRIER"))


def psi_edges(buckets: int = C.PSI_BUCKETS) -> list[float]:
    """Equal-width edges i·(1/buckets) of [0, 1] in double arithmetic, last edge exactly 1."""
    step = 1.0 / buckets
    return [i * step for i in range(buckets)] + [1.0]


def bin_index(x, edges: list[float]):
    """Zero-based bin of x over ``edges``: edge_i ≤ x < edge_i+1, the last bin closed; else NULL."""
    expr = None
    last = len(edges) - 2
    for i in range(last + 1):
        lo, hi = edges[i], edges[i + 1]
        cond = (x >= lo) & ((x <= hi) if i == last else (x < hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def psi(expected: DataFrame, actual: DataFrame, pd_col: str = "PD", buckets: int = C.PSI_BUCKETS,
        zero_share: float = C.PSI_ZERO_SHARE) -> DataFrame:
    """Population stability index of ``actual`` PD against ``expected`` PD.

    Σ (a − e)·ln(a/e) over equal-width bins of [0, 1]; a share of exactly 0
    becomes ``zero_share`` (no renormalising); values outside [0, 1] count in
    the sample size only.
    """
    edges = psi_edges(buckets)
    both = (expected.select(F.col(pd_col).alias("x"), F.lit(0).alias("_s"))
            .unionByName(actual.select(F.col(pd_col).alias("x"), F.lit(1).alias("_s"))))
    binned = both.select("_s", bin_index(F.col("x"), edges).alias("_b"))
    aggs = [F.count_if(F.col("_s") == 0).alias("N_EXPECTED"), F.count_if(F.col("_s") == 1).alias("N_ACTUAL")]
    for i in range(buckets):
        aggs += [F.count_if((F.col("_s") == 0) & (F.col("_b") == i)).alias(f"e{i}"),
                 F.count_if((F.col("_s") == 1) & (F.col("_b") == i)).alias(f"a{i}")]
    counts = binned.agg(*aggs)

    def share(c, n):
        s = F.try_divide(F.col(c).cast("double"), F.col(n).cast("double"))
        return F.when(s == 0.0, F.lit(zero_share)).otherwise(s)

    terms = [(share(f"a{i}", "N_ACTUAL") - share(f"e{i}", "N_EXPECTED"))
             * F.log(share(f"a{i}", "N_ACTUAL") / share(f"e{i}", "N_EXPECTED")) for i in range(buckets)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return counts.select("N_EXPECTED", "N_ACTUAL", total.alias("PSI")).withColumn("PSI_STATUS", psi_status("PSI"))


def roc_curve(scored: DataFrame, pd_col: str = "PD", label: str = C.LABEL) -> DataFrame:
    """ROC points at every distinct PD, descending, with collinear interior points thinned.

    An interior point is dropped when its step from the previous point equals
    its step to the next in both class counts; the first and last stay. The
    origin (THRESHOLD NULL, 0, 0) is prepended.
    """
    counts = _score_counts(scored, pd_col, label)
    ranked = prefix_sums(counts, "S", ["POS", "NEG"], descending=True)
    # Three class totals: the only figures that reach the driver.
    t = counts.agg(F.sum("POS").alias("P"), F.sum("NEG").alias("N"), F.count(F.lit(1)).alias("K")).first()
    n_pos, n_neg, k = float(t["P"] or 0), float(t["N"] or 0), int(t["K"] or 0)
    keep = ((F.col("ROW_INDEX") == 0) | (F.col("ROW_INDEX") == F.lit(k - 1))
            | (F.col("POS") != F.col("NEXT_POS")) | (F.col("NEG") != F.col("NEXT_NEG")))
    points = ranked.filter(keep).select(
        F.col("ROW_INDEX").alias("_i"), F.col("S").cast("double").alias("THRESHOLD"),
        F.try_divide(F.col("CUM_NEG").cast("double"), F.lit(n_neg)).alias("FPR"),
        F.try_divide(F.col("CUM_POS").cast("double"), F.lit(n_pos)).alias("TPR"))
    spark = scored.sparkSession
    origin = spark.createDataFrame([(-1, None, 0.0, 0.0)], "_i long, THRESHOLD double, FPR double, TPR double")
    return origin.unionByName(points).orderBy("_i").drop("_i")


def pd_density(scored: DataFrame, pd_col: str = "PD", label: str = C.LABEL, bins: int = C.DENSITY_BINS) -> DataFrame:
    """Histogram density of PD per label over that label's own [min, max], ``bins`` bins.

    Edges are min + i·w (last edge max); bin i holds edge_i ≤ PD < edge_i+1,
    the last bin also max; a constant class spans its value ± 0.5. Empty bins
    are emitted with count 0. DENSITY = COUNT / (class rows · (HI − LO)).
    """
    x = F.col(pd_col)
    ranges = (scored.filter(x.isNotNull()).groupBy(label)
              .agg(F.min(x).alias("mn"), F.max(x).alias("mx"), F.count(F.lit(1)).alias("rows")))
    ranges = ranges.select(
        label, "rows",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo0"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi0"))
    ranges = ranges.withColumn("w", (F.col("hi0") - F.col("lo0")) / F.lit(bins))

    def edge(i):
        return F.when(i >= bins, F.col("hi0")).otherwise(F.col("lo0") + i.cast("double") * F.col("w"))

    guess = F.least(F.greatest(F.floor((x - F.col("lo0")) / F.col("w")), F.lit(0)), F.lit(bins - 1)).cast("int")
    binned = scored.filter(x.isNotNull()).join(ranges, label).withColumn("_g", guess)
    fixed = (F.when(x < edge(F.col("_g")), F.col("_g") - 1)
             .when((F.col("_g") < bins - 1) & (x >= edge(F.col("_g") + 1)), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    counts = binned.select(label, fixed.alias("BIN")).groupBy(label, "BIN").agg(F.count(F.lit(1)).alias("COUNT"))
    grid = ranges.withColumn("BIN", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, [label, "BIN"], "left").select(
        F.col(label).alias(label), "BIN",
        edge(F.col("BIN")).alias("LO"), edge(F.col("BIN") + 1).alias("HI"),
        F.coalesce(F.col("COUNT"), F.lit(0)).cast("bigint").alias("COUNT"), "rows")
    return out.select(label, "BIN", "LO", "HI", "COUNT",
                      (F.col("COUNT") / (F.col("rows") * (F.col("HI") - F.col("LO")))).alias("DENSITY")
                      ).orderBy(label, "BIN")


def calibration(scored: DataFrame, pd_col: str = "PD", label: str = C.LABEL, buckets: int = C.PSI_BUCKETS) -> DataFrame:
    """Mean PD against the observed default rate in equal-width bins of PD, empty bins included."""
    bins = scored.sparkSession.range(buckets).select(F.col("id").cast("int").alias("BIN"))
    counted = scored.groupBy(bin_index(F.col(pd_col), psi_edges(buckets)).alias("BIN")).agg(
        F.count(F.lit(1)).alias("CLIENTS"), F.count_if(F.col(label) == 1).alias("DEFAULTS"), F.avg(pd_col).alias("MEAN_PD"))
    return (bins.join(counted, "BIN", "left").na.fill(0, ["CLIENTS", "DEFAULTS"])
            .withColumn("DEFAULT_RATE", F.try_divide(F.col("DEFAULTS").cast("double"), F.col("CLIENTS")))
            .withColumn("GAP", F.col("MEAN_PD") - F.col("DEFAULT_RATE")).orderBy("BIN"))
