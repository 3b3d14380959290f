"""Session helpers: a shared work folder and table loading.

Jobs that must cut lineage or publish intermediate tables write under the folder that
``spark.checkpoint.dir`` names.  It must be shared by all executors, so no job chooses one
by itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and published tables, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share before the session starts")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, never used folder below the work folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the work folder, for results that are both written and returned."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the stored table ``name`` (a Parquet file or folder) from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, work_folder: str | None = None
) -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, adaptive execution, a work folder.

    ``work_folder`` must be shared by all executors.  It may be left out for a local master, whose
    executors share this machine's disk; a new temporary folder is made then.
    """
    if work_folder is None:
        if not master.startswith("local[") and master != "local":
            raise ValueError("a cluster needs a work_folder that all executors share")
        work_folder = tempfile.mkdtemp(prefix="kestrel-work-")
    return (
        SparkSession.builder.master(master)
        .appName("kestrel")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work_folder)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
