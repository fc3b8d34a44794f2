"""CSV input: headed transaction files and raw CSV file drops stored line by line.

Missing values may be written as any of the usual missing-value tokens
(``riskflow.config.CSV_MISSING_TOKENS``); they become NULL before casting.

A file drop arrives as ``(file_name, line_no, line)`` rows. Line 1 of each
file is its header, and files may order columns differently, so every data
line is split (commas inside double quotes are kept), paired with its own
file's header by a join on ``file_name``, and read by column name. Lines whose
field count differs from the header, and lines without a TransactionID, go to
a quarantine output with file name, line number and reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.session import fits_broadcast, materialize_small
from riskflow.sources.payloads import typed_from_text

# One CSV field per match: a double-quoted field (quotes doubled inside) or a run of non-commas,
# each preceded by a comma; the line gets one in front. Possessive repeats keep long fields off the stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def null_if_missing_token(text: Column) -> Column:
    """NULL for a missing-value token (after trimming blanks), the text otherwise.

    ``isin`` over the token literals becomes a hash-set lookup in Spark.
    """
    return F.when(text.isNull() | F.trim(text).isin(*cfg.CSV_MISSING_TOKENS), F.lit(None).cast("string")).otherwise(
        text)


def unquote(text: Column) -> Column:
    """Strip one pair of surrounding double quotes and undo doubled quotes inside."""
    quoted = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2)
    inner = F.regexp_replace(F.substring(text, 2, 1 << 30).substr(F.lit(1), F.length(text) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(text)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line; the quote-aware split only runs on lines that contain a quote."""
    quote_aware = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), unquote)
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def typed_columns(fields: Column, schema: Sequence[tuple[str, str]]) -> list[Column]:
    """Columns of ``schema`` read from an array of fields (NULL for missing ones) through positions ``_pos_<name>``."""
    return [typed_from_text(F.try_element_at(fields, F.nullif(F.col(f"_pos_{n}"), F.lit(0))), t).alias(n) for n, t in schema]


def parse_transaction_csv(lines: DataFrame, schema: Sequence[tuple[str, str]] = tuple(cfg.UNLABELLED_SCHEMA)
                          ) -> tuple[DataFrame, DataFrame]:
    """(accepted transactions with file_name and line_no, quarantined lines) from a file drop.

    Each file's header is read once into the position of every known column
    (``array_position``, 0 when absent); data lines then pick fields by
    position, so the cost per line does not grow with the header width.
    Repeated identical lines are all accepted here; callers decide how to
    deduplicate.
    """
    header = F.transform(split_fields(F.col("line")), lambda c: F.trim(c))
    headers = lines.where(F.col("line_no") == 1).select(F.col("file_name").alias("_hf"), header.alias("_header"))
    headers = headers.select("_hf", F.size("_header").alias("_width"), *[
        F.array_position("_header", n).cast("int").alias(f"_pos_{n}") for n, _ in schema])
    headers = materialize_small(headers)  # one row per file
    if fits_broadcast(headers):
        headers = F.broadcast(headers)
    data = lines.where(F.col("line_no") > 1).join(headers, F.col("file_name") == F.col("_hf"), "left")
    data = data.withColumn("_fields", split_fields(F.col("line")))
    bad_shape = (
        F.when(F.col("_width").isNull(), "file has no header line")
        .when(F.trim(F.col("line")) == "", "blank line")
        .when(F.size("_fields") != F.col("_width"), "wrong field count")
    )
    data = data.withColumn("_reason", bad_shape)
    shaped = data.where(F.col("_reason").isNull())
    # Missing fields become NULL in the array, once, which keeps the code generated for the many columns small.
    shaped = shaped.withColumn("_fields", F.transform("_fields", null_if_missing_token))
    parsed = shaped.select("file_name", "line_no", "line", *typed_columns(F.col("_fields"), schema))
    accepted = parsed.where(F.col(cfg.KEY).isNotNull()).drop("line")
    quarantine = data.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason")
    ).unionByName(
        parsed.where(F.col(cfg.KEY).isNull()).select("file_name", "line_no", "line",
                                                     F.lit("no TransactionID").alias("reason"))
    )
    return accepted, quarantine


def first_line_per_key(accepted: DataFrame, key: str = cfg.KEY) -> DataFrame:
    """One row per key: the line that comes first by (file_name, line_no).

    ``min_by`` is a partial aggregate, so a key repeated many times still
    costs one partial row per map task.
    """
    value_cols = [c for c in accepted.columns if c != key]
    picked = accepted.groupBy(key).agg(
        F.min_by(F.struct(*value_cols), F.struct("file_name", "line_no")).alias("_row"))
    return picked.select(key, "_row.*")


def read_headed_csv(spark: SparkSession, path: str, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Read headed CSV files with every field as text, then map missing tokens to NULL and cast.

    Columns are matched by header name. Files are grouped by their header line
    and each group is read by its own, so files may order columns differently; a
    column that only some files have is NULL for the others.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.monotonically_increasing_id().alias("at"),
                                         F.col("_metadata.file_block_start").alias("start"))
    heads = lines.where(F.col("start") == 0).groupBy("file").agg(F.min_by("value", "at").alias("head"))
    parts = []
    for row in heads.groupBy("head").agg(F.collect_list("file").alias("files")).collect():
        raw = spark.read.option("header", True).option("escape", '"').csv(sorted(row["files"]))
        parts.append(raw.select(*[typed_from_text(null_if_missing_token(F.col(name)), typ).alias(name)
                                  for name, typ in schema if name in raw.columns]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{name} {typ}" for name, typ in schema))
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return whole.select(*[name for name, _ in schema if name in whole.columns])


def read_transaction_csv(spark: SparkSession, path: str, labelled: bool | None = None) -> DataFrame:
    """Headed transaction CSV with missing tokens as NULL; the label is read when present."""
    schema = cfg.TRANSACTION_SCHEMA
    return read_headed_csv(spark, path, schema)
