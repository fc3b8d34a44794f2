"""Parse JSON scoring requests into transaction rows, with a rejects output.

A request body should be ``{"records": [ {transaction}, ... ]}``. A request is
rejected when its body is not a JSON object with a non-empty ``records`` array
(truncated text, not JSON, a list, a missing or empty list); a record is
rejected when it is not an object or has no non-null ``TransactionID``.
Fields are read as text first, so numbers sent as strings still parse, and
then cast to the transaction schema; absent and explicit-null fields are both
NULL, unknown keys are ignored. Everything is built-in JSON functions, so the
same code parses a table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.functions.columns import nan_to_null

PAYLOAD_KEY = "payload_id"
RECORDS_SCHEMA = "struct<records: array<string>>"


def _is_object(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def typed_from_text(text: Column, typ: str) -> Column:
    """Cast JSON/CSV field text to ``typ``; 12.0 still becomes an integer, 12.7 becomes NULL."""
    if typ == "string":
        return text
    if typ in ("bigint", "int"):
        whole = text.try_cast("double")
        return F.when(F.coalesce(whole == F.floor(whole), F.lit(True)),
                      F.coalesce(F.when(~text.contains("."), text.try_cast(typ)), whole.try_cast(typ)))
    return nan_to_null(text.try_cast(typ))


def parse_requests(payloads: DataFrame) -> DataFrame:
    """One row per request: the request columns plus ``_records`` (array of record texts) and ``_reason``.

    ``_reason`` is NULL for an accepted request.
    """
    parsed = F.from_json(F.col("body"), RECORDS_SCHEMA)
    records = parsed.getField("records")
    reason = (
        F.when(~_is_object(F.col("body")) | parsed.isNull(), "body is not a JSON object")
        .when(records.isNull(), "no records array")
        .when(F.size(records) == 0, "empty records array")
    )
    return payloads.withColumn("_records", records).withColumn("_reason", reason)


def explode_records(requests: DataFrame, keep: tuple[str, ...] = (PAYLOAD_KEY, "source", "received_at")) -> DataFrame:
    """One row per record of an accepted request: ``record_index`` (0-based), parsed fields, ``_reason``."""
    accepted = requests.where(F.col("_reason").isNull())
    exploded = accepted.select(*keep, F.posexplode("_records").alias("record_index", "_record"))
    # Each record is parsed once into a text map; every column then reads the map.
    fields = F.from_json(F.col("_record"), "map<string,string>")
    out = exploded.withColumn("_fields", F.when(_is_object(F.col("_record")), fields))
    cols = {name: typed_from_text(F.col("_fields").getItem(name), typ) for name, typ in cfg.UNLABELLED_SCHEMA}
    out = out.select(*keep, F.col("record_index").cast("int").alias("record_index"), "_fields",
                     *[F.when(F.col("_fields").isNotNull(), c).alias(n) for n, c in cols.items()])
    reason = F.when(F.col("_fields").isNull(), "record is not a JSON object").when(
        F.col(cfg.KEY).isNull(), "record has no TransactionID")
    return out.withColumn("_reason", reason).drop("_fields")


def parse_score_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted records, rejected requests, rejected records) of deduplicated payloads.

    Callers deduplicate redelivered payload ids first (batch: ``dropDuplicates``;
    stream: within a watermark). Accepted records carry ``payload_id``,
    ``record_index`` and the conformed transaction columns.
    """
    requests = parse_requests(payloads)
    rejected_requests = requests.where(F.col("_reason").isNotNull()).select(
        PAYLOAD_KEY, "source", "received_at", F.col("_reason").alias("reason"))
    records = explode_records(requests)
    accepted = records.where(F.col("_reason").isNull()).drop("_reason")
    rejected_records = records.where(F.col("_reason").isNotNull()).select(
        PAYLOAD_KEY, "source", "received_at", "record_index", F.col("_reason").alias("reason"))
    return accepted, rejected_requests, rejected_records


def payload_quality_counts(payloads: DataFrame) -> DataFrame:
    """Per source: requests, rejected requests, records, rejected records, accepted records.

    Works on a deduplicated table or stream: one row per request is reduced to
    its own counts, then summed per source.
    """
    requests = parse_requests(payloads)
    n_records = F.when(F.col("_reason").isNull(), F.size("_records")).otherwise(F.lit(0))
    bad = F.when(F.col("_reason").isNull(), F.aggregate(
        "_records", F.lit(0),
        lambda acc, r: acc + F.when(
            ~_is_object(r) | typed_from_text(F.get_json_object(r, "$.TransactionID"), "bigint").isNull(), 1
        ).otherwise(0),
    )).otherwise(F.lit(0))
    per_request = requests.select(
        "source", F.col("_reason").isNotNull().cast("int").alias("_rejected"),
        n_records.alias("_records_n"), bad.alias("_bad"))
    return per_request.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum("_rejected").cast("bigint").alias("rejected_requests"),
        F.sum("_records_n").cast("bigint").alias("records"),
        F.sum("_bad").cast("bigint").alias("rejected_records"),
    ).withColumn("accepted_records", F.col("records") - F.col("rejected_records"))
