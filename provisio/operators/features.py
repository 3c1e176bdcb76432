"""Model inputs of the PD scorecard.

The statistics learned from the applications (medians, the median
credit-to-income ratio and category levels) form a small ``FeatureSpec``; it
is the only thing collected, and applying it is a single projection. Feature
columns in the wide frame are named by position (``x001``...) because level
names may hold spaces, dots or slashes, or differ only in case, which Spark
column resolution would not keep apart; the spec keeps the real names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio import config as C
from provisio.functions.columns import clean_double, safe_divide
from provisio.operators.quantiles import approx_medians, exact_medians


class TooManyLevelsError(ValueError):
    """A categorical column has more distinct levels than the model allows."""


@dataclass(frozen=True)
class FeatureSpec:
    medians: dict
    ratio_median: float | None
    levels: dict                   # source column -> sorted levels, first one included
    numeric: tuple = C.NUMERIC_FEATURES
    categorical: tuple = C.CATEGORICAL_FEATURES
    names: list = field(default_factory=list)
    extra: tuple = ()              # further columns that enter the model as they are

    @property
    def kept_levels(self) -> dict:
        return {c: lv[1:] for c, lv in self.levels.items()}


def impute_columns(apps: DataFrame, medians: dict, columns=C.NUMERIC_FEATURES) -> list:
    """Columns with NULL/NaN replaced by the given medians, as doubles."""
    return [F.coalesce(clean_double(c), F.lit(medians[c])).cast("double").alias(c) for c in columns]


def learn_medians(apps: DataFrame, columns=C.NUMERIC_FEATURES, exact: bool = True) -> dict:
    """Median of each column over all applications; an all-missing column fails, naming it."""
    if exact:
        return exact_medians(apps, columns, fail_on_empty=True)
    return approx_medians(apps, columns, fail_on_empty=True)


def impute_median(apps: DataFrame, medians: dict | None = None, columns=C.NUMERIC_FEATURES,
                  exact: bool = True) -> DataFrame:
    """One row per application with the numeric inputs median-filled (double)."""
    medians = medians if medians is not None else learn_medians(apps, columns, exact)
    return apps.select(C.CLIENT, *impute_columns(apps, medians, columns))


def _ratio(imputed_credit, imputed_income):
    return F.when(imputed_income != 0, safe_divide(imputed_credit, imputed_income))


def learn_ratio_median(imputed: DataFrame) -> float | None:
    """Exact median of credit/income over applications with non-zero imputed income."""
    r = imputed.select(_ratio(F.col("AMT_CREDIT"), F.col("AMT_INCOME_TOTAL")).alias("r"))
    return exact_medians(r, ["r"])["r"]


def derived_columns(imputed_cols: dict, ratio_median: float | None) -> list:
    """Credit-to-income ratio (zero income gets the median ratio), age and years employed."""
    credit, income = imputed_cols["AMT_CREDIT"], imputed_cols["AMT_INCOME_TOTAL"]
    birth, employed = imputed_cols["DAYS_BIRTH"], imputed_cols["DAYS_EMPLOYED"]
    return [
        F.coalesce(_ratio(credit, income), F.lit(ratio_median)).cast("double").alias("CREDIT_INCOME_RATIO"),
        (-birth / F.lit(C.DAYS_PER_YEAR)).alias("AGE_YEARS"),
        F.when(employed > 0, F.lit(0.0)).otherwise(-employed / F.lit(C.DAYS_PER_YEAR)).alias("YEARS_EMPLOYED"),
    ]


def derived_features(imputed: DataFrame, ratio_median: float | None = None) -> DataFrame:
    """One row per application with the three derived inputs."""
    if ratio_median is None:
        ratio_median = learn_ratio_median(imputed)
    cols = {c: F.col(c) for c in ("AMT_CREDIT", "AMT_INCOME_TOTAL", "DAYS_BIRTH", "DAYS_EMPLOYED")}
    return imputed.select(C.CLIENT, *derived_columns(cols, ratio_median))


def learn_levels(apps: DataFrame, columns=C.CATEGORICAL_FEATURES, max_levels: int | None = None) -> dict:
    """Distinct non-NULL values of each column, sorted by Unicode code point.

    Values are compared exactly (case, spaces and accents matter). One
    distinct pass covers all columns. There is no limit unless ``max_levels``
    is given; a column with more levels then fails the job.
    """
    columns = list(columns)
    stacked = apps.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("level")) for c in columns])))
    distinct = stacked.filter(F.col("level").isNotNull()).distinct()
    out = {c: [] for c in columns}
    for r in distinct.collect():
        out[r["col"]].append(r["level"])
    too_many = [c for c, levels in out.items() if max_levels is not None and len(levels) > max_levels]
    if too_many:
        raise TooManyLevelsError(f"{', '.join(too_many)} has more than {max_levels} levels")
    return {c: sorted(v) for c, v in out.items()}


def one_hot_columns(levels: dict) -> list:
    """(source column, level, feature name, 0/1 column) for every kept level (first dropped)."""
    out = []
    for c, lv in levels.items():
        for level in lv[1:]:
            out.append((c, level, f"{c}_{level}", F.col(c).eqNullSafe(F.lit(level)).cast("int")))
    return out


def one_hot_long(apps: DataFrame, levels: dict | None = None) -> DataFrame:
    """One row per application and kept level: SOURCE_COLUMN, LEVEL, FEATURE, VALUE."""
    levels = levels if levels is not None else learn_levels(apps)
    items = [F.struct(F.lit(c).alias("SOURCE_COLUMN"), F.lit(lv).alias("LEVEL"),
                      F.lit(name).alias("FEATURE"), v.alias("VALUE"))
             for c, lv, name, v in one_hot_columns(levels)]
    if not items:
        return apps.select(C.CLIENT, F.lit(None).cast("string").alias("SOURCE_COLUMN"),
                           F.lit(None).cast("string").alias("LEVEL"), F.lit(None).cast("string").alias("FEATURE"),
                           F.lit(None).cast("int").alias("VALUE")).limit(0)
    return apps.select(C.CLIENT, F.inline(F.array(*items)))


def learn_spec(apps: DataFrame, exact: bool = True, max_levels: int | None = None, extra=()) -> FeatureSpec:
    """Learn medians, the ratio median and category levels over all applications.

    ``extra`` names numeric columns without missing values that follow the other inputs.
    """
    medians = learn_medians(apps, C.NUMERIC_FEATURES, exact)
    imputed = apps.select(*impute_columns(apps, medians))
    ratio_median = learn_ratio_median(imputed)
    levels = learn_levels(apps, C.CATEGORICAL_FEATURES, max_levels)
    return FeatureSpec(medians=medians, ratio_median=ratio_median, levels=levels, names=input_names(levels) + list(extra), extra=tuple(extra))


def input_names(levels: dict) -> list[str]:
    """Names of all model inputs, in model order."""
    model_numeric = [c for c in C.NUMERIC_FEATURES if c not in C.NOT_MODEL_INPUTS]
    return model_numeric + list(C.DERIVED_FEATURES) + [name for _, _, name, _ in one_hot_columns(levels)]


def feature_cols(spec: FeatureSpec) -> list[str]:
    """Positional column names of the wide feature frame, in model order."""
    return [f"x{i:03d}" for i in range(1, len(spec.names) + 1)]


def feature_frame(apps: DataFrame, spec: FeatureSpec, keep=(C.CLIENT, C.LABEL)) -> DataFrame:
    """Wide frame: ``keep`` columns plus one double column per model input, in order."""
    bare = {c: F.coalesce(clean_double(c), F.lit(spec.medians[c])).cast("double") for c in C.NUMERIC_FEATURES}
    numeric = [bare[c] for c in C.NUMERIC_FEATURES if c not in C.NOT_MODEL_INPUTS]
    derived = derived_columns(bare, spec.ratio_median)
    dummies = [v.cast("double") for _, _, _, v in one_hot_columns(spec.levels)]
    values = numeric + derived + dummies + [F.col(c) for c in spec.extra]
    return apps.select(*keep, *[v.cast("double").alias(n) for v, n in zip(values, feature_cols(spec))])


def to_long(wide: DataFrame, spec: FeatureSpec, value_name: str = "VALUE", keep=(C.CLIENT, C.LABEL),
            with_index: bool = True) -> DataFrame:
    """Unpivot the wide feature frame to one row per application and feature."""
    items = []
    for i, (name, col) in enumerate(zip(spec.names, feature_cols(spec)), start=1):
        parts = [F.lit(i).alias("FEATURE_INDEX")] if with_index else []
        items.append(F.struct(*parts, F.lit(name).alias("FEATURE"), F.col(col).alias(value_name)))
    return wide.select(*keep, F.inline(F.array(*items)))
