"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "lexitally",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time, which matters because a few very common
    terms ("the", "and") hit the term join far more often than the rest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so it is
    where saved models, count files and stream checkpoints go.  When the
    setting is absent and the session runs in local mode, a fresh folder is
    made and registered as the checkpoint folder; on a cluster an absent
    setting is an error, because a machine-local folder would be lost with its
    executor.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        jdir = sc._jsc.getCheckpointDir()
        if jdir.isPresent():
            path = jdir.get()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="lexitally-")
        sc.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one job's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it in the shared checkpoint folder and read it from there.

    Used for tables that several branches of a plan read (a fitted model's
    counts, a confusion matrix): they are computed once instead of once per
    branch, and the lineage is cut, so a lost executor re-reads the stored
    rows instead of recomputing them from the corpus.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
