"""Evaluation of a fraud score against labels: threshold screen, PR and ROC areas, univariate screen.

Every metric starts from a table of label counts per distinct score, which
collapses the rows map-side; ranking metrics then need one running total over
distinct scores (:mod:`riskflow.operators.ordering`). The threshold screen
buckets scores into the fixed grid in one pass instead of one pass per threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.functions.columns import bucket_by_edges
from riskflow.operators.ordering import column_medians, running_totals
from riskflow.session import fits_broadcast, materialize
from riskflow.operators.profiling import numeric_long


def _label_counts(scored: DataFrame, score: str, label: str, group_cols: Sequence[str] = ()) -> DataFrame:
    return scored.where(F.col(score).isNotNull()).groupBy(*group_cols, score).agg(
        F.count(F.when(F.col(label) == 1, 1)).cast("bigint").alias("_pos"),
        F.count(F.when(F.col(label) == 0, 1)).cast("bigint").alias("_neg"),
    )


def _cumulated(counts: DataFrame, score: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Ascending running positives/negatives plus per-group totals P and N."""
    cum = running_totals(counts, [score], {"_cpos": "_pos", "_cneg": "_neg"}, group_cols)
    totals = counts.groupBy(*group_cols).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    if group_cols:
        totals = materialize(totals)
        return cum.join(F.broadcast(totals) if fits_broadcast(totals) else totals, list(group_cols))
    return cum.crossJoin(F.broadcast(totals))


def _ap_high():
    """Average-precision term for a score read high-is-fraud (descending)."""
    tp = F.col("_P") - F.col("_cpos") + F.col("_pos")
    fp = F.col("_N") - F.col("_cneg") + F.col("_neg")
    return F.when(F.col("_pos") > 0, (F.col("_pos") / F.col("_P")) * (tp / (tp + fp)))


def _ap_low():
    """Average-precision term for the negated score (ascending order of the value)."""
    return F.when(F.col("_pos") > 0, (F.col("_pos") / F.col("_P")) * (F.col("_cpos") / (F.col("_cpos") + F.col("_cneg"))))


def average_precision(scored: DataFrame, score: str = "score", label: str = cfg.LABEL) -> DataFrame:
    """Step-wise average precision: sum over distinct scores (descending) of recall gain x precision.

    One row; NULL when there are no positives.
    """
    cum = _cumulated(_label_counts(scored, score, label), score)
    return cum.agg(
        F.when(F.max("_P") > 0, F.sum(_ap_high())).alias("average_precision"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = cfg.LABEL) -> DataFrame:
    """Area under the ROC curve, ties counting one half; NULL when a class is empty. One row."""
    cum = _cumulated(_label_counts(scored, score, label), score)
    below = F.col("_cneg") - F.col("_neg")
    term = F.col("_pos").cast("double") * (below + F.col("_neg") * 0.5)
    return cum.agg(
        F.when((F.max("_P") > 0) & (F.max("_N") > 0), F.sum(term) / (F.max("_P") * F.max("_N")).cast("double"))
        .alias("roc_auc"))


def threshold_counts(scored: DataFrame, score: str = "score", label: str = cfg.LABEL,
                     grid: Sequence[float] | None = None) -> DataFrame:
    """Per grid threshold t: tp and fp of ``score >= t``, and the totals P and N.

    Each score is placed once by a comparison tree over the grid, counts are
    taken per grid cell (at most len(grid) + 1 rows), and the small cell table
    is cumulated against the grid.
    """
    grid = list(grid if grid is not None else cfg.threshold_grid())
    spark = scored.sparkSession
    cells = scored.where(F.col(score).isNotNull()).groupBy(
        bucket_by_edges(F.col(score), grid).alias("_cell")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("_neg"),
    )
    totals = cells.agg(F.coalesce(F.sum("_pos"), F.lit(0)).alias("P"), F.coalesce(F.sum("_neg"), F.lit(0)).alias("N"))
    grid_arr = F.array(*[F.lit(float(t)) for t in grid])
    points = spark.range(len(grid)).select(F.col("id").cast("int").alias("_i")).withColumn(
        "threshold", F.element_at(grid_arr, F.col("_i") + 1))
    # Both sides are bounded by the grid size, so the non-equi join is a tiny broadcast.
    flagged = points.join(F.broadcast(cells), F.col("_cell") >= F.col("_i") + 1, "left").groupBy("_i", "threshold").agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("fp"),
    )
    return flagged.crossJoin(F.broadcast(totals)).select(
        "_i", "threshold", "tp", "fp", F.col("P").cast("bigint").alias("P"), F.col("N").cast("bigint").alias("N"))


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0.0))


def screen_from_counts(counts: DataFrame) -> DataFrame:
    precision = _zero_if_null(F.try_divide(F.col("tp").cast("double"), F.nullif(F.col("tp") + F.col("fp"), F.lit(0))))
    recall = _zero_if_null(F.try_divide(F.col("tp").cast("double"), F.nullif(F.col("P"), F.lit(0))))
    out = counts.withColumn("precision", precision).withColumn("recall", recall)
    f1 = _zero_if_null(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                    F.nullif(F.col("precision") + F.col("recall"), F.lit(0.0))))
    return out.withColumn("f1", f1)


def threshold_screen(scored: DataFrame, score: str = "score", label: str = cfg.LABEL,
                     grid: Sequence[float] | None = None, detail: bool = False) -> DataFrame:
    """Precision, recall and F1 of ``score >= t`` for each grid threshold (0 on a zero denominator)."""
    screen = screen_from_counts(threshold_counts(scored, score, label, grid))
    if detail:
        return screen
    return screen.select("threshold", "precision", "recall", "f1")


def best_threshold(screen: DataFrame) -> DataFrame:
    """The grid row with the highest F1, then the highest precision, then the lowest threshold."""
    return screen.orderBy(F.col("f1").desc(), F.col("precision").desc(), F.col("threshold").asc()).limit(1)


def confusion_at_best(scored: DataFrame, score: str = "score", label: str = cfg.LABEL) -> DataFrame:
    """Best-F1 threshold and its tn, fp, fn, tp."""
    best = best_threshold(threshold_screen(scored, score, label, detail=True))
    return best.select(
        "threshold",
        (F.col("N") - F.col("fp")).cast("bigint").alias("tn"),
        F.col("fp").cast("bigint").alias("fp"),
        (F.col("P") - F.col("tp")).cast("bigint").alias("fn"),
        F.col("tp").cast("bigint").alias("tp"),
    )


def validation_snapshot(scored: DataFrame, score: str = "score", label: str = cfg.LABEL) -> DataFrame:
    """(metric, value) rows: PR-AUC, ROC-AUC and the best-F1 point, half-even rounded to 4 places.

    A NULL metric gives no row.
    """
    ap = average_precision(scored, score, label)
    auc = roc_auc(scored, score, label)
    best = best_threshold(threshold_screen(scored, score, label))
    wide = ap.crossJoin(auc).crossJoin(best).select(
        F.col("average_precision").alias("pr_auc"), "roc_auc", "threshold", "precision", "recall", "f1")
    metrics = ["pr_auc", "roc_auc", "threshold", "precision", "recall", "f1"]
    long = wide.unpivot([], metrics, "metric", "value")
    return long.where(F.col("value").isNotNull()).select("metric", F.bround("value", 4).alias("value"))


def univariate_screen(labelled: DataFrame, columns: Sequence[str] = tuple(cfg.NUMERIC_PROFILE_COLS),
                      label: str = cfg.LABEL) -> DataFrame:
    """How well each column alone ranks fraud: the better of the value's and its negation's AP.

    Missing values take the column's exact median (0 when it has none), a
    fitted scalar per column. All columns share one unpivot, one
    per-(column, value) count table and one running total per column over
    distinct values; the negated direction is the same running total read the
    other way, so no second sort is needed.
    """
    columns = list(columns)
    long = numeric_long(labelled, columns, keep=(label,))
    # Counted per (column, value) with missing values kept as their own NULL cell, so the ranking never sees rows.
    counts = materialize(long.groupBy("feature", "value").agg(
        F.count(F.when(F.col(label) == 1, 1)).cast("bigint").alias("_pos"),
        F.count(F.when(F.col(label) == 0, 1)).cast("bigint").alias("_neg"),
    ))
    found = column_medians(labelled, columns)
    fill = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(found.get(c) if found.get(c) is not None
                                                                         else 0.0).cast("double"))])
    filled = counts.select(
        "feature", F.coalesce(F.col("value"), fill[F.col("feature")]).alias("value"), "_pos", "_neg"
    ).groupBy("feature", "value").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    cum = _cumulated(filled, "value", ["feature"])
    scored = cum.groupBy("feature").agg(
        F.when(F.max("_P") > 0, F.sum(_ap_high())).alias("ap_high"),
        F.when(F.max("_P") > 0, F.sum(_ap_low())).alias("ap_low"),
    )
    return scored.select(
        "feature",
        F.greatest("ap_high", "ap_low").alias("best_univariate_ap"),
        F.when(F.col("ap_high") >= F.col("ap_low"), "high").otherwise("low").alias("direction"),
    )


def top_univariate_features(labelled: DataFrame, k: int = 15,
                            columns: Sequence[str] = tuple(cfg.NUMERIC_PROFILE_COLS)) -> DataFrame:
    """The k columns with the best univariate AP, with missingness and class medians."""
    from riskflow.operators.profiling import feature_class_profile

    screen = univariate_screen(labelled, columns)
    top = screen.orderBy(F.col("best_univariate_ap").desc(), F.col("feature").asc()).limit(k)
    profile = feature_class_profile(labelled, columns)
    return top.join(profile, "feature", "left").select(
        "feature", "best_univariate_ap", "direction", "missing_pct", "legit_median", "fraud_median")
