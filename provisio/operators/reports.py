"""Portfolio reports over the results table (SK_ID_CURR, PD, LGD, EAD, ECL, SCORE, IFRS9_STAGE).

Each report is one grouped aggregation over the results; group counts are
small (stages, bands, LGD values), so shares over all groups use a window on
the grouped rows, never on client rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provisio import config as C
from provisio.functions.columns import round_half_up, score_band


def _all_groups() -> Window:
    # A window over the grouped rows (a handful of stages, bands or LGD values).
    return Window.partitionBy(F.lit(0))


def portfolio_risk(results: DataFrame) -> DataFrame:
    """By stage: clients, EAD and ECL (0 places), mean PD and LGD and ECL coverage in percent (2 places)."""
    g = results.groupBy(F.col("IFRS9_STAGE").alias("Stage")).agg(
        F.count(F.lit(1)).alias("Num_Clients"), F.sum("EAD").alias("_ead"), F.sum("ECL").alias("_ecl"),
        F.avg("PD").alias("_pd"), F.avg("LGD").alias("_lgd"))
    return g.select(
        F.col("Stage").cast("int").alias("Stage"), "Num_Clients",
        round_half_up("_ead", 0).alias("Total_EAD"), round_half_up("_ecl", 0).alias("Total_ECL"),
        round_half_up(F.col("_pd") * 100, 2).alias("Avg_PD_Pct"),
        round_half_up(F.col("_lgd") * 100, 2).alias("Avg_LGD_Pct"),
        round_half_up(F.try_divide(F.col("_ecl"), F.col("_ead")) * 100, 2).alias("ECL_Coverage_Ratio_Pct"),
    ).orderBy("Stage")


def scorecard_performance(results: DataFrame) -> DataFrame:
    """Score statistics of impaired (stage 3, 'Default') against all other clients."""
    grp = F.when(F.col("IFRS9_STAGE") == 3, F.lit("Default")).otherwise(F.lit("Non-Default"))
    g = results.groupBy(grp.alias("Client_Group")).agg(
        F.count(F.lit(1)).alias("Num_Clients"), F.avg("SCORE").alias("_avg"),
        F.min("SCORE").alias("_min"), F.max("SCORE").alias("_max"), F.avg("PD").alias("_pd"))
    return g.select("Client_Group", "Num_Clients", round_half_up("_avg", 1).alias("Avg_Score"),
                    round_half_up("_min", 1).alias("Min_Score"), round_half_up("_max", 1).alias("Max_Score"),
                    round_half_up(F.col("_pd") * 100, 2).alias("Avg_PD_Pct"))


def score_bands(results: DataFrame, bands=C.SCORE_BANDS) -> DataFrame:
    """Every client's score with its named band (gaps between bands are out of range)."""
    return results.select(C.CLIENT, "SCORE", score_band(F.col("SCORE"), bands).alias("Score_Band"))


def loss_by_band_and_stage(results: DataFrame, bands=C.SCORE_BANDS) -> DataFrame:
    """Clients and unrounded EAD and ECL of every score band and stage that occur together."""
    return results.groupBy(score_band(F.col("SCORE"), bands).alias("Score_Band"), F.col("IFRS9_STAGE").cast("int").alias("IFRS9_STAGE")).agg(
        F.count(F.lit(1)).alias("NUM_CLIENTS"), F.sum("EAD").alias("TOTAL_EAD"), F.sum("ECL").alias("TOTAL_ECL"))


def booking_profile(results: DataFrame, bands=C.SCORE_BANDS) -> DataFrame:
    """By band and stage: clients, EAD and ECL (0 places); bands sort as strings."""
    return loss_by_band_and_stage(results, bands).select(
        "Score_Band", F.col("IFRS9_STAGE").alias("Stage"), F.col("NUM_CLIENTS").alias("Num_Clients"),
        round_half_up("TOTAL_EAD", 0).alias("Total_EAD"), round_half_up("TOTAL_ECL", 0).alias("Total_ECL")).orderBy("Score_Band", "Stage")


def score_range(results: DataFrame) -> DataFrame:
    return results.agg(F.min("PD").alias("MIN_PD"), F.max("PD").alias("MAX_PD"),
                       F.min("SCORE").alias("MIN_SCORE"), F.max("SCORE").alias("MAX_SCORE"))


def collateral_mix(results: DataFrame, secured: float = C.LGD_SECURED, unsecured: float = C.LGD_UNSECURED) -> DataFrame:
    """Clients, share and EAD of secured and unsecured exposure (by LGD value)."""
    g = results.groupBy("LGD").agg(F.count(F.lit(1)).alias("NUM_CLIENTS"), F.sum("EAD").alias("TOTAL_EAD"))
    label = (F.when(F.col("LGD") == secured, F.lit("secured"))
             .when(F.col("LGD") == unsecured, F.lit("unsecured"))
             .otherwise(F.concat(F.lit("lgd "), F.col("LGD").cast("string"))))
    return g.select(label.alias("COLLATERAL"), "LGD", "NUM_CLIENTS",
                    (F.col("NUM_CLIENTS") / F.sum("NUM_CLIENTS").over(_all_groups())).alias("SHARE"),
                    "TOTAL_EAD").orderBy("LGD")


def stage_distribution(results: DataFrame) -> DataFrame:
    g = results.groupBy("IFRS9_STAGE").agg(F.count(F.lit(1)).alias("NUM_CLIENTS"))
    return g.select(F.col("IFRS9_STAGE").cast("int").alias("IFRS9_STAGE"), "NUM_CLIENTS",
                    (F.col("NUM_CLIENTS") / F.sum("NUM_CLIENTS").over(_all_groups())).alias("SHARE")).orderBy("IFRS9_STAGE")


def ecl_by_stage(results: DataFrame, stages=(1, 2, 3)) -> DataFrame:
    """Total ECL of each of the given stages, 0 when a stage is empty (one scan)."""
    one = results.agg(*[F.sum(F.when(F.col("IFRS9_STAGE") == s, F.col("ECL"))).alias(f"_s{s}") for s in stages])
    items = [F.struct(F.lit(s).cast("int").alias("IFRS9_STAGE"),
                      F.coalesce(F.col(f"_s{s}"), F.lit(0.0)).alias("TOTAL_ECL")) for s in stages]
    return one.select(F.inline(F.array(*items)))


def class_distribution(apps: DataFrame, num_features: int, label: str = C.LABEL) -> DataFrame:
    return (apps.groupBy(label).agg(F.count(F.lit(1)).alias("COUNT"))
            .select(label, "COUNT", F.lit(num_features).cast("int").alias("NUM_FEATURES")).orderBy(label))


def input_profile(spark: SparkSession, apps: DataFrame, history: DataFrame | None, label: str = C.LABEL) -> DataFrame:
    """Rows and columns of each input and the observed default rate."""
    a = apps.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("rate")).first()
    rows = [("application_train", a["n"], len(apps.columns), a["rate"])]
    if history is not None:
        rows.append(("pos_cash_balance", history.count(), len(history.columns), None))
    return spark.createDataFrame(rows, "TABLE_NAME string, ROWS bigint, COLUMNS int, DEFAULT_RATE double")


def key_results(results: DataFrame, auc: DataFrame, brier: DataFrame, psi: DataFrame) -> DataFrame:
    """One row: exposure, loss, coverage and the validation metrics (each a one-row frame)."""
    t = results.agg(F.sum("EAD").alias("e"), F.sum("ECL").alias("l")).first()
    a, b, p = auc.first(), brier.first(), psi.first()
    ead, loss = t["e"], t["l"]
    cov = None if (ead is None or ead == 0 or loss is None) else 100.0 * loss / ead
    row = (ead, loss, cov, a["AUC"], a["GINI"], b["BRIER"], p["PSI"], p["PSI_STATUS"])
    return results.sparkSession.createDataFrame(
        [row], "TOTAL_EAD double, TOTAL_ECL double, COVERAGE_PCT double, AUC double, GINI double, "
               "BRIER double, PSI double, PSI_STATUS string")
