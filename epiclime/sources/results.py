"""The result store: read-side defaults and the batch-partitioned sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiclime.config import cluster_cores
from epiclime.schemas import LOG_COLUMNS, RESULT_MEASURES
from epiclime.sources.topics import as_glob

# Read-side defaults for columns an older export lacks: measures and the
# stress index read as 0, the humidity level as the empty string. Country,
# season, disease and ingested_at have no default.
_DEFAULTS = {
    **{m: 0.0 for m in RESULT_MEASURES},
    "weather_stress_index": 0,
    "humidity_level": "",
}
_TYPES = {
    "doc_id": T.StringType(),
    "country": T.StringType(),
    "season": T.StringType(),
    "disease": T.StringType(),
    **{m: T.DoubleType() for m in RESULT_MEASURES},
    "humidity_level": T.StringType(),
    "weather_stress_index": T.IntegerType(),
    "ingested_at": T.TimestampType(),
}


def _log_field(name: str) -> T.StructField:
    # Spark's name for the value of a column in files written before it existed.
    default = {"EXISTS_DEFAULT": repr(_DEFAULTS[name])} if name in _DEFAULTS else None
    return T.StructField(name, _TYPES[name], True, default)


_LOG_SCHEMA = T.StructType([_log_field(name) for name in LOG_COLUMNS])


def result_log_scan(log: DataFrame) -> DataFrame:
    """Give any export of the result store the one fixed schema.

    A column absent from the input is filled with its default (or null where
    there is none). Present values, nulls included, are copied unchanged.
    """
    present = set(log.columns)
    cols = []
    for name in LOG_COLUMNS:
        if name in present:
            cols.append(F.col(name).cast(_TYPES[name]).alias(name))
        elif name in _DEFAULTS:
            cols.append(F.lit(_DEFAULTS[name]).cast(_TYPES[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(_TYPES[name]).alias(name))
    return log.select(*cols)


def read_result_log(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read exports of the result store with the read-side defaults applied.

    A Parquet folder may mix older files that lack columns with newer ones:
    the reader fills a column absent from a file with the column's default
    for the rows of that file alone.
    """
    if fmt != "parquet":
        return result_log_scan(spark.read.options(**options).format(fmt).load(path))
    return spark.read.options(**options).schema(_LOG_SCHEMA).parquet(path)


def read_result_log_stream(spark: SparkSession, path: str) -> DataFrame:
    """Parquet exports of the result store as a stream: files that land later are read when they do."""
    return spark.readStream.schema(_LOG_SCHEMA).parquet(as_glob(path))


def write_batches(results: DataFrame, path: str, partition_col: str = "batch_id", replace: bool = True) -> None:
    """Write rows partitioned by batch, replacing only the batches present.

    With ``replace=False`` the table must be new; a backfill writes this way,
    which spares the driver the swap of every batch's folder.

    Dynamic partition overwrite makes a retried batch replace its own rows
    instead of adding a second copy; batches absent from ``results`` are
    left untouched, and an empty input changes nothing. Rows are first
    range-partitioned on the batch column into as many tasks as the cluster
    has cores, so each batch is written by one task as one file instead of
    one small file per task per batch. The explicit count keeps adaptive
    execution from coalescing the writers into a single task.
    """
    clustered = results.repartitionByRange(cluster_cores(results.sparkSession), partition_col)
    writer = clustered.write.partitionBy(partition_col)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


_DISCOVERY_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch-partitioned table, listing its partition folders with one task per core.

    A table with thousands of batch folders is otherwise listed by a job
    with one task per folder. The setting is restored after the listing.
    """
    cores = cluster_cores(spark)
    previous = spark.conf.get(_DISCOVERY_PARALLELISM, None)
    spark.conf.set(_DISCOVERY_PARALLELISM, str(cores))
    try:
        df = spark.read.parquet(path)
    finally:
        if previous is None:
            spark.conf.unset(_DISCOVERY_PARALLELISM)
        else:
            spark.conf.set(_DISCOVERY_PARALLELISM, previous)
    return df
