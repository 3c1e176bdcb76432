"""The number of tasks follows the number of rows."""

from provisio.operators import behaviour, dealing, defaults, staging, vintage
from provisio.sources.schemas import APPLICATIONS, HISTORY
from provisio.sources.store import TableStore


def test_parts_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(dealing, "TASK_ROWS", 10)
    # A made-up history: 30 loans of 10 months.
    history = spark.range(300).selectExpr("id % 30 AS SK_ID_PREV", "id % 7 AS SK_ID_CURR", "-(id div 30) AS MONTHS_BALANCE", "id % 120 AS SK_DPD")
    assert dealing.deal(history, "SK_ID_PREV").rdd.getNumPartitions() == 30
    clients = history.select("SK_ID_CURR").distinct()
    for rows in (staging.monthly_stage(history), staging.stage_as_of_series(history), staging.observed_default_rate(history),
                 vintage.vintage(history), defaults.default_episodes(history), behaviour.behavioural_features(clients, history)):
        assert "SK_ID_PREV#" in (plan := rows._jdf.queryExecution().toString()) and ", 30), REPARTITION_BY_NUM" in plan
