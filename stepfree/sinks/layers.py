"""Writers for the Bronze, Silver and Gold layers and the SQL table over Gold.

A layer is a Parquet folder rewritten as a whole (or, for Bronze tap data,
one partition per member file). The row count is collected while writing
through an ``Observation``, so reporting costs no second pass.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Rows per output file at most, so one task writing a huge partition (a large
# archive member is parsed by one task) still leaves files later scans can split.
MAX_RECORDS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class LayerReport:
    """What one write put into a layer."""

    layer: str
    path: str
    rows: int
    columns: int

    def __str__(self) -> str:
        return f"{self.layer} written: {self.rows} rows, {self.columns} columns -> {self.path}"


def write_layer(
    df: DataFrame,
    path: str,
    layer: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    keep_others: bool = True,
) -> LayerReport:
    """Write ``df`` as Parquet at ``path``, replacing earlier output.

    With ``partition_by`` the write replaces only the partitions present in
    ``df`` (dynamic partition overwrite, set on the writer itself so it does
    not depend on the session), unless ``keep_others`` is false.
    """
    obs = Observation(f"rows_{layer}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic" if keep_others else "static").partitionBy(*partition_by)
    writer.parquet(path)
    report = LayerReport(layer, path, int(obs.get["rows"]), len(df.columns))
    log.info("%s", report)
    return report


CONTENT_PROPERTY = "stepfree.content"


def table_content(spark: SparkSession, name: str) -> str | None:
    """What the catalog table ``name`` was registered for; null if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(CONTENT_PROPERTY)


def register_external_table(spark: SparkSession, name: str, path: str, content: str) -> DataFrame:
    """Point the catalog table ``name`` at the Parquet folder ``path``, which holds ``content``.

    The table stores no data of its own. A new table is created; an existing
    one is switched to the new folder in one catalog update, so a query sees
    either the previous folder or the new one, never a mix of both.
    """
    named = f"('{CONTENT_PROPERTY}' = '{content}')"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES {named}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}' TBLPROPERTIES {named}")
    spark.catalog.refreshTable(name)
    return spark.table(name)
