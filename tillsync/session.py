"""Work folders and settings taken from the Spark session.

Jobs that write (stores, indexes, archives, load logs, staging copies) put
their output under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when the session names none (a local run or
a test) is a fresh private folder created and registered as the checkpoint
folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Defaults of the landed data's configuration; each can be overridden with a
# session setting of the same name under "tillsync.".
DEFAULTS = {
    "source.secret": "tallow-quince-7781",   # seals landed API payloads
    "mask.secret": "orchid-ledger-2290",     # reversible column masking
}


def setting(spark: SparkSession, name: str) -> str:
    return spark.conf.get(f"tillsync.{name}", DEFAULTS[name])


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` (a private one only if unset).

    Also makes sure the context checkpoints (``DataFrame.checkpoint``) into
    that folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="tillsync-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:  # some sessions refuse core settings at run time
            pass
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return posixpath.join(work_root(spark), "tillsync", purpose, f"run-{uuid.uuid4().hex}")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once to the work folder and read it back, for jobs that use it several times."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
