"""Session settings and the shared storage folder.

Jobs that store tables (silver, gold, landing, raw loads, stream checkpoints)
write below the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by all executors, so written tables survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings every job relies on. Static settings (memory, cores) are the
# deployment's business and are left alone.
RUNTIME_SETTINGS = {
    # Dates and instants are computed in UTC; landing instants are UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Micros rather than INT96 so timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # HotSpot does not JIT-compile methods above 8000 bytes of bytecode; a
    # whole-stage method that large (the point-of-sale text conversion) would
    # run interpreted, so such subtrees fall back to per-operator code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Only the partitions a job writes are replaced.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    A session in local mode that names none gets a scratch folder of its own:
    there every executor runs in the one JVM, so a local folder is shared.
    On a cluster an unset folder is an error, since a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "the cluster before running jobs that store tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one job run."""
    return f"{shared_folder(spark)}/shelfwise/{purpose}/{uuid.uuid4().hex}"
