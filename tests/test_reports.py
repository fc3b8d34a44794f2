"""Reports compute each of their summaries once, however many of its values they list."""

from pyspark.sql import functions as F
from riskflow.operators.profiling import decile_lift


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan()


def test_decile_lift_ranks_its_rows_once(spark):
    rows = spark.range(100).select(F.col("id").alias("TransactionID"), (F.col("id") >= 90).cast("int").alias("isFraud"))
    lift = decile_lift(rows, F.col("TransactionID"))
    assert "Window" not in optimized(lift).toString()
    assert [(r.fraud_rate > 0, r.value_max) for r in lift.orderBy("decile").collect()][-1] == (True, 99)
