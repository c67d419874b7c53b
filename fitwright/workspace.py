"""Helpers for materialising intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from threading import Thread
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitwright.sources.filesystem import hadoop_path

_OBSERVATION_SECONDS = 10


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fitwright-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/fitwright-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    folder = new_folder_path(spark)
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def write_interim(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` like ``checkpoint``, but as Parquet, which is much faster to read for many narrow rows."""
    location = f"{create_temp_folder(rows.sparkSession)}/rows"
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def checkpoint_and_measure(
    rows: DataFrame,
    materialise: Callable[[DataFrame], DataFrame] = checkpoint,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``rows`` and compute the aggregates and the row count (``"rows"``) in the same pass."""
    observation = Observation()
    metric_exprs = [
        aggregate.alias(name)
        for name, aggregate in {"rows": expr("count(*)"), **aggregates}.items()
    ]
    materialised = materialise(rows.observe(observation, *metric_exprs))
    # Observed metrics arrive as a listener event, which an overloaded session may drop.
    metrics = {}
    metrics_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    metrics_thread.start()
    metrics_thread.join(_OBSERVATION_SECONDS)
    return (
        materialised,
        dict(metrics) or materialised.agg(*metric_exprs).first().asDict(),
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small driver-side result, using Arrow so that scans need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
