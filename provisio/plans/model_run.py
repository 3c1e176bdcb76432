"""Fitting and validating the PD model end to end.

Inputs are built over all applications (medians and levels learned on all
rows), split 80/20 stratified on the label, scaled and weighted on the train
part, fitted, and both parts scored. The wide feature frame is persisted once
because the scaler, the fit and the scoring all read it; if an executor is
lost Spark recomputes the lost blocks from lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio import config as C
from provisio.operators import features, model, scaling, split, validation


# What losses need beside the PD goes along with it, so that they need no join back to the applications.
KEPT = (C.CLIENT, C.LABEL, C.REALTY_FLAG, "AMT_CREDIT")


@dataclass
class FittedModel:
    spec: features.FeatureSpec
    scaler: scaling.Standardizer
    weights: dict
    model: model.PDModel
    scored: DataFrame        # KEPT, IS_TEST and PD for every application


def fit_pd(apps: DataFrame, test_share: float = C.TEST_SHARE, seed: int = C.SPLIT_SEED,
           inverse_reg: float = C.INVERSE_REGULARISATION, balanced: bool = True, extra=()) -> FittedModel:
    """Fit on the train part and score all of ``apps``; ``extra`` names further numeric inputs."""
    spec = features.learn_spec(apps, extra=extra)
    cols = features.feature_cols(spec)
    wide = features.feature_frame(apps, spec, keep=KEPT)
    parted = split.stratified_split(wide, test_share=test_share, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    train = parted.filter(~F.col("IS_TEST"))
    scaler = scaling.fit_standardizer(train, cols)
    weights = scaling.class_weight_map(train) if balanced else {0: 1.0, 1: 1.0}
    scaled = scaler.transform(parted)
    fitted = model.fit_pd_model(scaled.filter(~F.col("IS_TEST")), cols, spec.names, weights,
                                inverse_reg=inverse_reg)
    scored = model.score(scaled, fitted, keep=[*KEPT, "IS_TEST"]).persist(StorageLevel.MEMORY_AND_DISK)
    scored.count()
    parted.unpersist()
    return FittedModel(spec, scaler, weights, fitted, scored)


def coefficients(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    """Intercept and one row per model input: its scaling and its coefficient on the scaled value."""
    rows = [(0, "(intercept)", None, None, float(fitted.model.intercept))]
    rows += [(i, name, float(mean), float(scale), float(value)) for i, (name, mean, scale, value) in enumerate(
        zip(fitted.spec.names, fitted.scaler.means, fitted.scaler.scales, fitted.model.coefficients, strict=True), start=1)]
    return spark.createDataFrame(rows, "FEATURE_INDEX int, FEATURE string, MEAN double, STD double, COEFFICIENT double")


def validation_metrics(scored: DataFrame) -> DataFrame:
    """One row: split sizes, test defaults, AUC, Gini and Brier on test PD, PSI of train vs test."""
    test = scored.filter(F.col("IS_TEST"))
    train = scored.filter(~F.col("IS_TEST"))
    sizes = scored.agg(F.count_if(~F.col("IS_TEST")).alias("N_TRAIN"), F.count_if(F.col("IS_TEST")).alias("N_TEST"),
                       F.count_if(F.col("IS_TEST") & (F.col(C.LABEL) == 1)).alias("TEST_DEFAULTS")).first()
    a = validation.auc_gini(test).first()
    b = validation.brier(test).first()
    p = validation.psi(train, test).first()
    row = (sizes["N_TRAIN"], sizes["N_TEST"], sizes["TEST_DEFAULTS"], a["AUC"], a["GINI"], b["BRIER"],
           p["PSI"], p["PSI_STATUS"])
    return scored.sparkSession.createDataFrame(
        [row], "N_TRAIN bigint, N_TEST bigint, TEST_DEFAULTS bigint, AUC double, GINI double, BRIER double, "
               "PSI double, PSI_STATUS string")
