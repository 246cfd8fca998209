"""Where each job writes its layers under the lake root."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stepfree.session import dataset_label, lake_root

#: Folder of a layer built from the files of all periods at once.
ALL_PERIODS = "all-periods"


def layer_path(spark: SparkSession, data_dir: str, layer: str, *parts: str) -> str:
    """Folder of one layer for one input folder, e.g. ``<lake>/<input>/gold/2024``.

    The same input and parameters always map to the same folder, so a rerun
    replaces its earlier output instead of adding to it.
    """
    safe = [p.replace("/", "_") for p in parts if p]
    return "/".join([lake_root(spark), dataset_label(data_dir), layer, *safe])
