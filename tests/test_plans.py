"""The full run with and without history, and the refresh jobs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from provisio.operators import exposure, vintage
from provisio.plans import jobs
from provisio.sources.store import TableStore


def test_refresh_is_repeatable(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    a = {r.VIEW_NAME: r.ROW_COUNT for r in jobs.datamart_refresh(spark, folder).collect()}
    b = {r.VIEW_NAME: r.ROW_COUNT for r in jobs.datamart_refresh(spark, folder).collect()}
    assert a == b and set(a) == {"v_ifrs9_staging", "v_client_current_stage", "v_vintage_analysis", "v_exposure"}
    store = TableStore(spark)
    assert store.table("v_exposure").count() == a["v_exposure"]
