"""Readers for transaction and device-session tables.

Every reader returns a DataFrame with the canonical column set, types and order
(``riskflow.config``). Columns absent from the input become typed NULLs, extra
columns are dropped, and NaN in floating-point columns becomes NULL, so the
operators downstream see exactly one missing marker. The projections are plain
``select``s, so Catalyst still prunes unused columns down to the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.functions.columns import nan_to_null


class MissingColumnsError(ValueError):
    """Raised when an input table lacks columns a job cannot do without."""


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stream_source_path(path: str) -> str:
    """A glob naming exactly ``path``, so a file stream can watch a single-file table or a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def conform(df: DataFrame, schema: Sequence[tuple[str, str]], required: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` onto ``schema``: cast, fill absent columns with NULL, drop extras.

    Raises :class:`MissingColumnsError` when a column in ``required`` is absent.
    """
    present = set(df.columns)
    absent = [c for c in required if c not in present]
    if absent:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(absent)}")
    cols = []
    for name, typ in schema:
        if name in present:
            c = F.col(name).cast(typ)
            if typ == "double":
                c = nan_to_null(c)
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def conform_transactions(df: DataFrame, labelled: bool = False, required: Sequence[str] = (cfg.KEY,)) -> DataFrame:
    schema = cfg.TRANSACTION_SCHEMA if labelled else cfg.UNLABELLED_SCHEMA
    return conform(df, schema, required)


def conform_sessions(df: DataFrame) -> DataFrame:
    return conform(df, cfg.SESSION_SCHEMA, (cfg.KEY,))


def read_transactions(spark: SparkSession, path: str, labelled: bool = False,
                      required: Sequence[str] = (cfg.KEY,)) -> DataFrame:
    """Read a transaction table (Parquet, or headed CSV when ``path`` ends in .csv)."""
    if path.lower().endswith(".csv"):
        from riskflow.sources.csv_files import read_transaction_csv

        raw = read_transaction_csv(spark, path)
    else:
        raw = read_parquet(spark, path)
    return conform_transactions(raw, labelled=labelled, required=required)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    if path.lower().endswith(".csv"):
        from riskflow.sources.csv_files import read_headed_csv

        raw = read_headed_csv(spark, path, cfg.SESSION_SCHEMA)
    else:
        raw = read_parquet(spark, path)
    return conform_sessions(raw)


class Tables:
    """The inputs of the fraud workload, read from one folder of Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def labelled(self) -> DataFrame:
        return read_transactions(self.spark, self.path("txn_train"), labelled=True)

    def unlabelled(self) -> DataFrame:
        return read_transactions(self.spark, self.path("txn_test"), labelled=False)

    def sessions(self) -> DataFrame:
        return read_sessions(self.spark, self.path("identity_sessions"))

    def payloads(self) -> DataFrame:
        return read_parquet(self.spark, self.path("score_payloads"))

    def csv_lines(self) -> DataFrame:
        return read_parquet(self.spark, self.path("txn_csv_lines"))

    def raw(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name))
