"""Shared pieces of the streaming jobs: sources, folders and the run loop.

Every job reads its input as a file stream, keeps its progress in a
checkpoint folder under the session's checkpoint root, and writes through
``foreachBatch`` sinks that are idempotent per batch id. A stopped job that is
started again with the same checkpoint resumes after the last committed batch,
and a replayed batch rewrites exactly what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stepfree.session import dataset_label, lake_root


# Layout version of stream outputs and state; a change of state schema gets a
# new version so an old checkpoint is never resumed with an incompatible state.
STREAM_LAYOUT = "v6"

# Session setting: most new files one micro-batch takes (unset: all available).
MAX_FILES_CONF = "spark.stepfree.stream.maxFilesPerTrigger"

# State grows with the stations and days seen, so it is kept on disk, not on the executors' heap.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``data_dir``.

    Files named ``<name>.parquet`` or ``<name>-<anything>.parquet`` are picked
    up as they land, and so are the part files of folders with such a name; the
    schema is taken from the files present at start.
    """
    pattern = f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    max_files = max_files or int(spark.conf.get(MAX_FILES_CONF, "0"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def stream_folders(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    """(checkpoint folder, output folder) of a streaming job over one input folder.

    The checkpoint lives inside the output folder, so progress and output
    always move together: a restart never skips rows whose output is missing.
    """
    out = f"{lake_root(spark)}/{dataset_label(data_dir)}/streams/{job}/{STREAM_LAYOUT}"
    return f"{out}/_checkpoint", out


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
) -> None:
    """Process everything available now, batch by batch, then stop.

    Unless the session names a state store, the query's state is kept on disk.
    """
    spark = stream.sparkSession
    chosen = spark.conf.get(STATE_STORE_CONF, None)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    if sink:
        writer = writer.foreachBatch(sink)
    try:
        if chosen is None:
            spark.conf.set(STATE_STORE_CONF, STATE_ON_DISK)
        query = writer.start()  # takes a copy of the session's settings
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE_CONF)
    query.awaitTermination()
    error = query.exception()
    if error:
        raise error
