"""Declared schemas of the inputs and of the results table.

Inputs are bound by column name, never by position: a delivered file may carry
more columns, or the same columns in another order.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Applications: one row per client, SK_ID_CURR unique, TARGET the 0/1 label.
APPLICATIONS = _schema([
    ("SK_ID_CURR", _L), ("TARGET", _L),
    ("NAME_CONTRACT_TYPE", _S), ("CODE_GENDER", _S), ("FLAG_OWN_CAR", _S), ("FLAG_OWN_REALTY", _S),
    ("CNT_CHILDREN", _L),
    ("AMT_INCOME_TOTAL", _D), ("AMT_CREDIT", _D), ("AMT_ANNUITY", _D), ("AMT_GOODS_PRICE", _D),
    ("NAME_EDUCATION_TYPE", _S), ("NAME_FAMILY_STATUS", _S), ("NAME_INCOME_TYPE", _S), ("NAME_HOUSING_TYPE", _S),
    ("DAYS_BIRTH", _L), ("DAYS_EMPLOYED", _L), ("DAYS_REGISTRATION", _D), ("DAYS_ID_PUBLISH", _L),
    ("OCCUPATION_TYPE", _S), ("CNT_FAM_MEMBERS", _D), ("REGION_RATING_CLIENT", _L),
    ("EXT_SOURCE_1", _D), ("EXT_SOURCE_2", _D), ("EXT_SOURCE_3", _D),
    ("OBS_30_CNT_SOCIAL_CIRCLE", _D), ("DEF_30_CNT_SOCIAL_CIRCLE", _D),
    ("OBS_60_CNT_SOCIAL_CIRCLE", _D), ("DEF_60_CNT_SOCIAL_CIRCLE", _D),
    ("AMT_REQ_CREDIT_BUREAU_YEAR", _D),
])

# Monthly repayment history: one row per loan and month, not enforced.
HISTORY = _schema([
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("MONTHS_BALANCE", _L),
    ("CNT_INSTALMENT", _D), ("CNT_INSTALMENT_FUTURE", _D), ("NAME_CONTRACT_STATUS", _S),
    ("SK_DPD", _L), ("SK_DPD_DEF", _L),
])

# Delivered history rows with their delivery time.
FEED = T.StructType(list(HISTORY.fields) + [T.StructField("INGESTED_AT", T.TimestampType(), True)])

# Stress scenarios kept as a table.
SCENARIOS = _schema([("SCENARIO_ID", _L), ("Scenario", _S), ("PD_Multiplier", _D), ("Description", _S)])

# Per-client results of a loss run.
RESULTS = _schema([
    ("SK_ID_CURR", _L), ("PD", _D), ("LGD", _D), ("EAD", _D), ("ECL", _D), ("SCORE", _D), ("IFRS9_STAGE", _I),
])


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
