"""The fitted PD model as a table, and scoring with nothing but that table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio import config as C
from provisio.functions.columns import score_band, scorecard_points
from provisio.operators import features, model, scaling
from provisio.plans.model_run import FittedModel
from provisio.sources.store import TableStore

TABLE = "pd_model"
SCHEMA = "PART string, NAME string, LEVEL string, POSITION int, MEAN double, STD double, VALUE double"


@dataclass(frozen=True)
class SavedModel:
    spec: features.FeatureSpec
    scaler: scaling.Standardizer
    model: model.PDModel

    def scores(self, apps: DataFrame) -> DataFrame:
        """PD, score and band of each application, from its own row alone.

        Missing values and the ratio at zero income take what was learned at the fit, and a category
        value that the fit didn't see counts as missing. TARGET isn't needed.
        """
        scaled = self.scaler.transform(features.feature_frame(apps, self.spec, keep=(C.CLIENT,)))
        scored = model.score(scaled, self.model, keep=[C.CLIENT]).withColumn("SCORE", scorecard_points("PD"))
        return scored.withColumn("Score_Band", score_band(F.col("SCORE")))


def save_model(store: TableStore, fitted: FittedModel, table: str = TABLE) -> DataFrame:
    """Write medians, category levels, scaling and coefficients as rows, replacing an earlier model."""
    spec, scaler, pd_model = fitted.spec, fitted.scaler, fitted.model
    rows = [("median", name, None, None, None, None, value) for name, value in spec.medians.items()]
    rows += [("ratio", "CREDIT_INCOME_RATIO", None, None, None, None, spec.ratio_median),
             ("intercept", "(intercept)", None, None, None, None, pd_model.intercept)]
    rows += [("level", name, level, at, None, None, None) for name, levels in spec.levels.items() for at, level in enumerate(levels)]
    rows += [("input", name, None, at, float(mean), float(scale), value) for at, (name, mean, scale, value) in enumerate(
        zip(spec.names, scaler.means, scaler.scales, pd_model.coefficients, strict=True))]
    return store.write(store.spark.createDataFrame(rows, SCHEMA), table)


def load_model(store: TableStore, table: str = TABLE) -> SavedModel:
    """The model of the table; learns nothing."""
    parts: dict = {part: [] for part in ("median", "ratio", "intercept", "level", "input")}
    # A few hundred rows: one for each model input, median and category level.
    for row in store.table(table).orderBy("POSITION").collect():
        parts[row["PART"]].append(row)
    levels: dict = {name: [] for name in C.CATEGORICAL_FEATURES}
    for row in parts["level"]:
        levels[row["NAME"]].append(row["LEVEL"])
    inputs = parts["input"]
    spec = features.FeatureSpec(medians={row["NAME"]: row["VALUE"] for row in parts["median"]}, ratio_median=parts["ratio"][0]["VALUE"],
                                levels=levels, names=[row["NAME"] for row in inputs])
    columns = features.feature_cols(spec)
    return SavedModel(spec, scaling.Standardizer(columns, [row["MEAN"] for row in inputs], [row["STD"] for row in inputs]),
                      model.PDModel(spec.names, columns, [row["VALUE"] for row in inputs], parts["intercept"][0]["VALUE"]))
