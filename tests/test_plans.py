"""Physical-plan checks: no Python UDFs, no single-task windows past the task bound, pushdown and top-k."""

import contextlib
import io
import os

import pytest

from riskflow.plans import jobs, queries
from riskflow.session import ROWS_PER_TASK_CONF

PLAN_JOBS = [
    "amount_ratio_decile_lift", "rank_deciles", "percentile_rank", "feature_class_profile",
    "univariate_screen", "chronological_split", "build_feature_matrix", "rolling_card_velocity",
    "channel_risk_slice", "identity_features", "median_impute",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def single_task_windows(text: str) -> list[str]:
    """Window specs whose first element is an ordering, i.e. windows without any partition key.

    The running offsets over the per-bucket totals table are exempt: that table
    has one row per range bucket, a bound set by the bucket count.
    """
    found = []
    for line in text.splitlines():
        for part in line.split("windowspecdefinition(")[1:]:
            first = part.split(", ")[0]
            if (" ASC" in first or " DESC" in first) and not first.startswith("_range_bucket"):
                found.append(line.strip())
    return found


def _job(name):
    return getattr(queries, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_udf_and_no_constant_window(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    spark.conf.set(ROWS_PER_TASK_CONF, "997")
    try:
        text = plan_text(_job(name)(spark, folder))
    finally:
        spark.conf.unset(ROWS_PER_TASK_CONF)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, f"{name} runs Python per row: {node}"
    assert not single_task_windows(text), f"{name} has a single-task window"


def test_small_inputs_rank_in_one_task(spark, data_root):
    # Below the task bound one task ranks everything; the detector above must see that window.
    text = plan_text(queries.rank_deciles(spark, os.path.join(data_root, "sf0.01")))
    assert single_task_windows(text)


def test_scan_pushdown_and_pruning(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    text = plan_text(queries.channel_fraud_rate(spark, folder))
    assert "PushedFilters: [IsNotNull(channel)]" in text
    assert "ReadSchema: struct<channel:string,isFraud:int>" in text
