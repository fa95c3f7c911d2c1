"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from epiclime.sources.results import read_partitioned


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply ``trigger`` (keyword arguments of ``DataStreamWriter.trigger``) when given."""
    return writer.trigger(**trigger) if trigger else writer


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table a stream writes to, or an empty frame if nothing was written yet."""
    try:
        return read_partitioned(spark, path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_epoch(df: DataFrame, path: str, epoch_id: int, epoch_col: str = "epoch") -> None:
    """Write one micro-batch's rows under its epoch, replacing that epoch if it is replayed.

    A micro-batch that runs again after a failure gets the same epoch id and
    the same input, so overwriting its partition makes the write exactly-once.
    """
    (
        df.withColumn(epoch_col, F.lit(epoch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(epoch_col)
        .parquet(path)
    )
