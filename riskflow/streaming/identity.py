"""Keep the per-transaction session aggregate current as session rows keep arriving.

The store is append-only: each increment adds the mergeable state of its own
transactions, in a partition named after the increment, and readers combine the
states. An increment therefore costs what it brings, however large the store
is, and writing it again replaces its own partition with the same rows.

* :func:`upsert_sessions` adds a batch increment; :func:`stored_aggregate` adds
  up all increments of a transaction.
* :func:`run_session_aggregate_stream` runs a checkpointed streaming
  aggregation, whose micro-batches hold the complete state of the transactions
  they changed; :func:`streamed_aggregate` takes each transaction's latest.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.operators.identity import (
    STATE_COLUMNS,
    finalize_session_state,
    merge_session_state,
    session_state,
    session_state_exprs,
)
from riskflow.sources.tables import conform_sessions, stream_source_path

_SESSION_DDL = ", ".join(f"{name} {typ}" for name, typ in cfg.SESSION_SCHEMA)
_INCREMENT = "increment"


def _append(states: DataFrame, root: str, increment: str) -> None:
    states.withColumn(_INCREMENT, F.lit(increment)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(_INCREMENT).parquet(root)


def _stored_states(spark: SparkSession, root: str) -> DataFrame:
    """All stored states with their increment; no rows before the first one."""
    schema = session_state(spark.createDataFrame([], _SESSION_DDL)).schema.add(_INCREMENT, "string")
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """The session features of every transaction over all increments merged so far."""
    return finalize_session_state(merge_session_state(_stored_states(spark, root)))


def upsert_sessions(spark: SparkSession, root: str, sessions: DataFrame, increment_id: str) -> bool:
    """Merge newly arrived session rows into the stored aggregate; False when already merged."""
    increment = "sha256-" + hashlib.sha256(increment_id.encode()).hexdigest()  # ids may be longer than a folder name
    if not _stored_states(spark, root).where(F.col(_INCREMENT) == increment).isEmpty():
        return False
    _append(session_state(conform_sessions(sessions)), root, increment)
    return True


def streamed_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """The session features of every transaction as of the stream's last micro-batch."""
    latest = _stored_states(spark, root).groupBy(cfg.KEY).agg(
        F.max_by(F.struct(*STATE_COLUMNS), _INCREMENT).alias("state"))
    return finalize_session_state(latest.select(cfg.KEY, "state.*"))


def run_session_aggregate_stream(spark: SparkSession, source_path: str, root: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None) -> None:
    """Aggregate a session file stream into the store until the available input is consumed.

    The streaming aggregation keeps per-key state in Spark's checkpointed
    state store; each micro-batch emits the keys it changed (``update`` mode)
    with their complete state. A micro-batch that is replayed after a stop
    replaces its own partition. ``root`` and ``checkpoint`` belong together:
    a stream with a new checkpoint needs a new root.
    """
    reader = spark.readStream.schema(_SESSION_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = conform_sessions(reader.parquet(stream_source_path(source_path)))
    state = stream.groupBy(cfg.KEY).agg(*session_state_exprs())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _append(batch, root, f"batch-{batch_id:012d}")

    query = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
