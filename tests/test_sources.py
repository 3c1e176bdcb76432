"""Typed reads, delivered CSV files and the optional history source."""

import os

import pytest
from pyspark.errors import AnalysisException
from provisio.sources import store as store_source
from provisio.sources import tables
from provisio.sources.schemas import HISTORY, names


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_parquet_round_trip_and_nan_as_null(spark, scratch):
    df = spark.createDataFrame([(1, 2, -1, float("nan"), 1.0, "Active", 0, 0)],
                               "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, CNT_INSTALMENT double, "
                               "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD long, SK_DPD_DEF long")
    path = os.path.join(scratch, "h.parquet")
    df.write.parquet(path)
    back = tables.read_history(spark, path).first()
    assert back.CNT_INSTALMENT is None and back.CNT_INSTALMENT_FUTURE == 1.0


def test_optional_history(spark, scratch):
    assert tables.read_optional_history(spark, os.path.join(scratch, "absent.parquet")) is None
    # A deliberately corrupt file, made up for the test: any read error but a missing path must raise.
    broken = os.path.join(scratch, "broken.parquet")
    os.makedirs(broken)
    _write(os.path.join(broken, "part-0.parquet"), "not parquet")
    with pytest.raises(Exception) as err:
        tables.read_optional_history(spark, broken).collect()
    assert not (isinstance(err.value, AnalysisException) and err.value.getCondition() == "PATH_NOT_FOUND")


def test_applications_share_a_warehouse(spark, monkeypatch):
    """An application whose catalog lacks a table leaves the files alone that another one reads."""
    store = store_source.TableStore(spark)
    first = store.write(spark.range(3), "shared_name")
    assert store.path_of("shared_name") == first.inputFiles()[0].rpartition("/")[0].replace("file:///", "file:/")
    store.drop("shared_name")
    monkeypatch.setattr(store_source, "_APPLICATION", "other")
    assert store.write(spark.range(5), "shared_name").count() == 5
    assert store.write(spark.range(4), "shared_name").count() == 4
    assert spark.read.parquet(store.path_of("shared_name")).count() == 4  # written again, there is one copy
    assert first.count() == 3
