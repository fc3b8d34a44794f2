"""Score JSON scoring requests as a stream, and count their quality per source.

The request stream is deduplicated on ``payload_id`` however late a request
arrives: the ids seen are kept for good, in a state store on disk. It is parsed with the same code as the batch path, joined to static
lookups and session features, and scored by the bundle's model loaded once
per query. Scores and rejects go to append-only file sinks whose checkpoints
make the output exactly-once across restarts. Quality counts are a
checkpointed streaming aggregation written as a complete table after every
micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.plans.scoring import score_transactions, with_decision
from riskflow.sources.bundle import Bundle
from riskflow.sources.payloads import PAYLOAD_KEY, parse_score_payloads, payload_quality_counts
from riskflow.sources.tables import stream_source_path

PAYLOAD_SCHEMA = "payload_id bigint, received_at timestamp, source string, body string"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SCORED_COLUMNS = [PAYLOAD_KEY, "record_index", cfg.KEY, "fraud_probability", "threshold", "recommended_action"]


def read_payload_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(source_path))


def deduplicate_stream(payloads: DataFrame) -> DataFrame:
    """Drop redelivered requests. Without a watermark no request is ever too late to count."""
    payloads.sparkSession.conf.set(STATE_STORE_CONF, DISK_STATE_STORE)
    return payloads.dropDuplicates([PAYLOAD_KEY])


def score_payloads(bundle: Bundle, payloads: DataFrame, session_agg: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored records, rejects) for deduplicated payloads, batch or stream.

    Rejects hold both unparsable requests (``record_index`` NULL) and records
    without a TransactionID.
    """
    accepted, bad_requests, bad_records = parse_score_payloads(payloads)
    scored = score_transactions(bundle, accepted, session_agg=session_agg, keep=(PAYLOAD_KEY, "record_index"))
    scored = with_decision(scored, bundle).select(*SCORED_COLUMNS)
    rejects = bad_requests.select(PAYLOAD_KEY, "source", "received_at",
                                  F.lit(None).cast("int").alias("record_index"), "reason").unionByName(bad_records)
    return scored, rejects


def run_payload_scoring_stream(spark: SparkSession, source_path: str, bundle: Bundle, session_agg: DataFrame,
                               out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Run the scoring stream over all available requests into ``out_dir``/scored and ``out_dir``/rejects."""
    stream = deduplicate_stream(read_payload_stream(spark, source_path, max_files_per_trigger))
    scored, rejects = score_payloads(bundle, stream, session_agg)
    queries = [
        scored.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "scored"))
        .trigger(availableNow=True).start(os.path.join(out_dir, "scored")),
        rejects.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "rejects"))
        .trigger(availableNow=True).start(os.path.join(out_dir, "rejects")),
    ]
    for q in queries:
        q.awaitTermination()


def run_payload_quality_stream(spark: SparkSession, source_path: str, out_dir: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Maintain per-source request and record counts in ``out_dir``/quality.

    The aggregation state is checkpointed; after each micro-batch the complete
    count table overwrites the output, which is idempotent if a batch is replayed.
    """
    stream = deduplicate_stream(read_payload_stream(spark, source_path, max_files_per_trigger))
    counts = payload_quality_counts(stream)
    target = os.path.join(out_dir, "quality")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(target)

    query = (counts.writeStream.outputMode("complete")
             .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "quality"))
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
