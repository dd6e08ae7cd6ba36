"""Shared working folders for results, stream state and lineage cuts.

Jobs that write (published reports, stream state, round-trip checks) need a
folder every executor can reach. It comes from the session's
``spark.checkpoint.dir``, the cluster's shared checkpoint location; a job
never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "published results and stream state are written under it"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/mixcredit/{job}/{uuid.uuid4().hex}"
