"""Session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Settings for large loads: adaptive execution re-plans joins and partition
# counts from measured stage sizes and splits skewed join partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # So many barcodes in one lookup are tested one by one against Bloom filters.
    "spark.sql.parquet.pushdown.inFilterThreshold": "200",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs that write tables, stream checkpoints or cut lineage put their files
    under it, so every executor and a restarted driver see the same paths.
    Only a local-mode session (one machine, as in tests) without the setting
    gets a fresh temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set: name a shared folder (for example "
                "on the cluster's distributed file system) for tables and checkpoints")
        root = tempfile.mkdtemp(prefix="pricefold-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/pricefold/{name}-{uuid.uuid4().hex[:12]}"


# Folders that a task writes side by side; rows of more folders are sorted first.
OPEN_FOLDERS = 8


def stage_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` once as Parquet under the checkpoint root and return the
    table read back.  Used where an expensive scan (decompressing archives,
    parsing files) feeds several consumers: each then reads the staged
    columns it needs instead of repeating the scan, and the lineage is cut.
    With `partition_by`, a consumer that filters on those columns reads only
    their folders.  A task then keeps a file open in each of a few folders, as
    sorting its rows by folder would take memory for all of them."""
    spark = df.sparkSession
    folder = new_work_dir(spark, name)
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, "0")
    spark.conf.set(setting, str(OPEN_FOLDERS))
    try:
        df.write.partitionBy(*partition_by).parquet(folder)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python code in tasks (the file readers) reference functions
    of this package; workers on other machines, or started from another
    folder, can only import them if the package travels with the job.  It is
    zipped on the driver and added with addPyFile, which Spark distributes.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="pricefold-pkg-"), "pricefold.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
