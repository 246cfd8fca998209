"""Spark session settings and the shared work folders the jobs write to.

Jobs never pick a machine-local folder on a cluster: layers, checkpoints and
stream state live under the folder named by ``spark.checkpoint.dir`` (or the
lake root given by ``spark.stepfree.lake``). Only a local-mode session with
neither setting gets a fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_CONF = "spark.stepfree.lake"


def build_session(
    app_name: str = "stepfree",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session tuned for these jobs.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones (one station carries a large
    share of all tap rows).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # a task writing a few partitions (members, verdicts) keeps their files
        # open instead of sorting its rows by partition first
        "spark.sql.maxConcurrentOutputFileWriters": "16",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Cores available to the session (falls back to the shuffle partition count)."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written layers.

    Read from the session (``spark.checkpoint.dir`` or an already set
    checkpoint directory). Only a local session with no setting gets its own
    temporary folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="stepfree-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def written_once(df: DataFrame) -> DataFrame:
    """The rows from a checkpoint: several steps then read them without repeating the work before."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The rows from compressed columns in the checkpoint folder: small files for many short rows.

    Spark estimates the size of a checkpoint as it did for the steps before it, and that of a
    join as the product of its sides. In a loop of joins the estimate grows to millions of
    digits, which fill the driver's memory. Here it is the size of the files.
    """
    path = f"{checkpoint_root(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lake_root(spark: SparkSession) -> str:
    """Root folder of the Bronze, Silver and Gold layers."""
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/lake"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the lake root for one run of a job."""
    return f"{lake_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def dataset_label(data_dir: str) -> str:
    """Stable short name for an input folder, used to keep outputs apart."""
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(data_dir)).hex[:8]}"
