"""Session-level settings: the shared work folder and tuning knobs.

Jobs that must materialise intermediate data (to cut lineage or to freeze a
range partitioning) write into the folder the cluster names in
``spark.checkpoint.dir``. Only when a session has none, as in local runs and
tests, does :func:`work_root` create a private one; on a cluster it refuses to.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows one task may rank or sort by itself before an ordering is split into range buckets.
ROWS_PER_TASK_CONF = "riskflow.ordering.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 5_000_000

# Rows sampled per range bucket when choosing bucket boundaries.
SAMPLE_PER_BUCKET = 40

# Largest fitted lookup table (in rows) that joins broadcast it by hint.
BROADCAST_ROWS_CONF = "riskflow.lookup.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created locally only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
    local = tempfile.mkdtemp(prefix="riskflow-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, *parts)


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` into the shared folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_small(df: DataFrame) -> DataFrame:
    """Checkpoint a small fitted table (bounded by its group count) as one file.

    Downstream plans then read a tiny scan instead of re-running the fit, and
    the optimizer sees its real size when choosing a broadcast.
    """
    work_root(df.sparkSession)
    return df.repartition(1).checkpoint(eager=True)  # an exchange, so that the aggregation below stays parallel


def fits_broadcast(lookup: DataFrame) -> bool:
    """Whether a lookup table's counted size is within the configured broadcast bound.

    Lookups join on skewed keys (a channel or issuer can carry a third of all
    rows); broadcasting keeps the hot key from landing in one task. A lookup
    over the bound is left to adaptive execution, whose skew-join handling
    splits hot partitions. Call it on materialized tables, where counting is cheap.
    """
    limit = int(lookup.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
    return lookup.count() <= limit
