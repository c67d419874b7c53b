import pytest
from pyspark.errors import PySparkException

from fitwright.llm import frames
from fitwright.llm.frames import STORING_SETTINGS, materialize


def test_materialize_restores_config_on_failure(spark):
    original_values = [spark.conf.get(key) for key in STORING_SETTINGS]
    with pytest.raises(PySparkException):
        materialize(spark.range(3).selectExpr("id", "id"))
    assert [spark.conf.get(key) for key in STORING_SETTINGS] == original_values


def test_materialize_does_not_set_config_that_already_matches(spark, monkeypatch):
    monkeypatch.setattr(
        frames,
        "STORING_SETTINGS",
        {key: spark.conf.get(key) for key in STORING_SETTINGS},
    )
    monkeypatch.delattr(type(spark.conf), "set")
    assert materialize(spark.range(3)).count() == 3
