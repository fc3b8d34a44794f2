"""One clean row per transaction from everything that arrived about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.sources.payloads import PAYLOAD_KEY

# Columns of a live transaction besides its key; the review outcome comes later.
LIVE_COLUMNS = [name for name, _ in cfg.UNLABELLED_SCHEMA if name not in (cfg.KEY, cfg.REVIEW_FLAG)]


def consolidate_arrivals(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Per TransactionID: the number of arrivals and each column's latest non-NULL value.

    ``lines`` are accepted CSV lines in order of (file_name, line_no), and
    ``records`` accepted request records in order of (received_at, payload_id,
    record_index); any record is later than any line. One arrival may lack
    fields that another has, so every column takes its own latest value, all in
    one aggregation.
    """
    def arrived(df: DataFrame, at: str, request: str, file: str, place: str) -> DataFrame:
        order = F.struct(F.expr(at).cast("timestamp").alias("at"), F.expr(request).cast("bigint").alias("request"),
                         F.expr(file).cast("string").alias("file"), F.expr(place).cast("bigint").alias("place"))
        return df.select(cfg.KEY, *LIVE_COLUMNS, order.alias("_order"))

    # NULL sorts first, so lines, which have no time of arrival, come before all records.
    arrivals = arrived(lines, "NULL", "NULL", "file_name", "line_no").unionByName(
        arrived(records, "received_at", PAYLOAD_KEY, "NULL", "record_index"))
    return arrivals.groupBy(cfg.KEY).agg(
        F.count(F.lit(1)).alias("arrivals"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c) for c in LIVE_COLUMNS])
