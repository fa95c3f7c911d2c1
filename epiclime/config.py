"""Session-level settings shared by the jobs.

Jobs never create a SparkSession; they take the caller's. Output folders for
checkpoints, result tables and quarantines come from the shared folder named
by ``spark.checkpoint.dir``, so that every executor and a restarted driver see
the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Largest row count a dimension may have before a join stops broadcasting it.
DEFAULT_BROADCAST_ROW_LIMIT = 1_000_000


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. Only when the session leaves it unset
    (a local test session) is a fresh temporary folder created, once per
    application, and made the context's checkpoint folder so that
    ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="epiclime-")
        root = _LOCAL_ROOTS[app]
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    except Exception:
        # Sessions without a SparkContext (Spark Connect) manage it server side.
        pass
    return root.rstrip("/")


def cluster_cores(spark: SparkSession, fallback: int | None = None) -> int:
    """The cluster's default parallelism; ``fallback`` (or the shuffle partition
    count) where the session exposes no SparkContext (Spark Connect)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return fallback or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the answer is no. Callers use it before hinting a broadcast, and fall
    back to a shuffle join otherwise.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for snapshots that must not be recomputed from a source that may
    have changed since (the disease history), and that must survive the loss
    of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
