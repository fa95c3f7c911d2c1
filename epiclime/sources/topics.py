"""Topic envelopes: bounded and streaming scans, de-duplication and the topic sink.

A topic is read either through a broker connector (``format="kafka"`` with
its options) or, offline, from landed envelopes in Parquet. Both give the
envelope columns ``key, value, topic, partition, offset, timestamp,
timestampType``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.config import cluster_cores
from epiclime.schemas import ENVELOPE, MESSAGE_ID


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Bounded scan of a whole topic, from the earliest to the latest offset.

    With ``fmt="kafka"`` pass ``subscribe`` and ``kafka.bootstrap.servers``;
    ``startingOffsets``/``endingOffsets`` default to earliest/latest, and
    ``minPartitions`` to the cluster's cores (see :func:`_split_hot_partitions`).
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **_split_hot_partitions(spark), **options}
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.schema(ENVELOPE).options(**options).format(fmt).load(path)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Streaming scan of a topic.

    Offline, a folder (or file) of landed envelopes is read as a file stream;
    new files are picked up as they land. With ``fmt="kafka"`` a first run
    starts at the latest offset, as a live consumer does.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "latest", **_split_hot_partitions(spark), **options}
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(ENVELOPE).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(as_glob(path))


def as_glob(path: str) -> str:
    """The same location written as a glob pattern.

    A file stream source reads a folder, or the files a glob names. A table
    landed as a single file is neither, so its last character is turned into
    a one-character class (``x.parquet`` becomes ``x.parque[t]``), which
    matches exactly that file, or exactly that folder's files.
    """
    stripped = path.rstrip("/")
    if any(ch in stripped for ch in "*?[{"):
        return stripped
    return f"{stripped[:-1]}[{stripped[-1]}]"


def _split_hot_partitions(spark: SparkSession) -> dict[str, str]:
    """Kafka reader options that split large topic partitions across tasks.

    Messages are keyed by country, so a country with a large share of the
    traffic fills one topic partition. The Kafka source reads a topic
    partition with one task unless ``minPartitions`` asks for more; then it
    divides large partitions into offset ranges read in parallel.
    """
    return {"minPartitions": str(cluster_cores(spark))}


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message: landed copies share ``(topic, partition, offset)``.

    Landed copies are exact, so after decoding they are equal in every
    column and a plain ``distinct`` over the decoded row collapses them. That
    plans as a hash aggregate with a map-side combine, where ``dropDuplicates``
    on the key alone would sort the whole table to keep the first of each
    string column. Run after decoding and projecting, so the shuffle carries
    typed columns rather than raw payloads. The message id is part of every
    row, so a hot country or partition does not skew the exchange.
    """
    missing = [c for c in MESSAGE_ID if c not in df.columns]
    if missing:
        raise ValueError(f"message id columns missing: {missing}")
    return df.distinct()


def write_topic(
    messages: DataFrame,
    path: str,
    topic: str,
    key: Column,
    value: Column,
    timestamp: Column | None = None,
    partitions: int = 8,
    fmt: str = "parquet",
    mode: str = "append",
    offset: Column | None = None,
    **options: str,
) -> None:
    """Publish one message per row, keyed by ``key``.

    With ``fmt="kafka"`` the broker assigns partitions and offsets. Offline,
    the envelope is landed as Parquet: the partition is a hash of the key, as
    a keyed producer does, and the offset comes from ``offset`` (see
    :func:`envelopes`).
    """
    if fmt == "kafka":
        (
            messages.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"))
            .write.format("kafka")
            .options(topic=topic, **options)
            .save()
        )
        return
    envelopes(messages, topic, key, value, timestamp, partitions, offset).write.mode(mode).options(**options).format(
        fmt
    ).save(path)


def envelopes(
    messages: DataFrame,
    topic: str,
    key: Column,
    value: Column,
    timestamp: Column | None = None,
    partitions: int = 8,
    offset: Column | None = None,
) -> DataFrame:
    """Landed envelopes of ``messages``: keyed and hashed to a partition.

    ``offset`` should derive from the row's own identity (a fetch id, a hash
    of file and line), so that messages published by different jobs or
    stream triggers never share an id and a replayed trigger republishes the
    same ids. Without it, offsets are unique only within this one write. The
    broker time is ``timestamp`` when given (for example a fetch time), else
    the publish time.
    """
    ts = timestamp if timestamp is not None else F.current_timestamp()
    return messages.select(
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        (offset if offset is not None else F.monotonically_increasing_id()).cast("long").alias("offset"),
        ts.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def identity_offset(*cols: str) -> Column:
    """A non-negative 63-bit offset hashed from the columns that identify a row."""
    return F.xxhash64(*[F.col(c) for c in cols]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
