"""Small tables that a stream carries from trigger to trigger."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.sources.offsets import RANGES, merge_ranges, offset_ranges, unseen


class Generations:
    """A table that every trigger writes anew, from what the trigger before it left.

    A trigger that runs again after a failure finds the same earlier
    generation and replaces its own, so nothing counts twice. Only one
    generation is read, whatever the number of triggers so far. Older ones
    stay on storage; all but the last few may be expired there.
    """

    def __init__(self, path: str, schema: str):
        self.path = path
        self.schema = schema

    def before(self, spark: SparkSession, epoch_id: int) -> DataFrame:
        """The newest generation older than ``epoch_id``; empty for the first trigger."""
        if epoch_id > 0:
            try:
                return spark.read.schema(self.schema).parquet(f"{self.path}/epoch={epoch_id - 1}")
            except AnalysisException:
                newest = self._newest(spark, epoch_id)
                if newest is not None:
                    return spark.read.schema(self.schema).parquet(f"{self.path}/epoch={newest}")
        return spark.createDataFrame([], self.schema)

    def _newest(self, spark: SparkSession, epoch_id: int) -> int | None:
        try:
            table = spark.read.parquet(self.path)
        except AnalysisException:
            return None
        return table.where(F.col("epoch") < epoch_id).agg(F.max("epoch")).first()[0]

    def write(self, table: DataFrame, epoch_id: int) -> DataFrame:
        """Keep ``table`` as the generation of ``epoch_id`` and read it back."""
        path = f"{self.path}/epoch={epoch_id}"
        table.write.mode("overwrite").parquet(path)
        return table.sparkSession.read.schema(self.schema).parquet(path)


class SeenMessages:
    """Which messages of a topic a stream has read, so that copies are known however late they land.

    Kept as ranges of offsets: a topic partition without gaps takes one row,
    however many messages it has.
    """

    def __init__(self, path: str):
        self.ranges = Generations(path, RANGES)

    def take(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        """The messages of ``batch`` that no earlier trigger had. Copies within the batch remain."""
        known = self.ranges.before(batch.sparkSession, epoch_id)
        self.ranges.write(merge_ranges(known.unionByName(offset_ranges(batch))).coalesce(1), epoch_id)
        return unseen(batch, known)
