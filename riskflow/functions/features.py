"""Row-level behavioural feature expressions.

Each function returns Spark Column expressions over one transaction row, so
the features compile into a single whole-stage-codegen projection and work the
same on a batch or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.functions.columns import clip0, count_true, zero_if_null_or_negative


def log_amount(amount: str = cfg.AMOUNT) -> Column:
    """ln(1 + amount), negatives first raised to 0; NULL stays NULL."""
    return F.log1p(clip0(amount).cast("double"))


def ratio_to(amount: str | Column, denominator: Column) -> Column:
    """amount / denominator, NULL when the denominator is 0 or NULL (the amount keeps its sign)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.try_divide(a.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def maturity_scores() -> dict[str, Column]:
    """Sender and recipient maturity (ln(1 + x)) and recipient risk 1/(age + 1).

    NULL and negative history or age count as 0, so none of these is ever NULL.
    """
    sender = zero_if_null_or_negative(cfg.SENDER_HISTORY).cast("double")
    recipient = zero_if_null_or_negative(cfg.RECIPIENT_AGE).cast("double")
    return {
        "sender_maturity_score": F.log1p(sender),
        "recipient_maturity_score": F.log1p(recipient),
        "recipient_risk": F.lit(1.0) / (recipient + F.lit(1.0)),
    }


def _counter_total() -> Column:
    total = F.lit(0).cast("bigint")
    for c in cfg.C_COLS:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total


def velocity_features() -> dict[str, Column]:
    """Mean, maximum and log total of the counters, with NULL counters as 0."""
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("double") for c in cfg.C_COLS]
    total = _counter_total().cast("double")
    return {
        "velocity_mean": total / F.lit(float(len(cfg.C_COLS))),
        "velocity_max": F.greatest(*filled),
        "log_velocity_total": F.log1p(F.when(total < 0, F.lit(0.0)).otherwise(total)),
    }


def match_flag_features() -> dict[str, Column]:
    """Failed and available match flags, the failure rate, and flag completeness."""
    false_count = count_true([F.col(c) == "F" for c in cfg.M_COLS])
    available = count_true([F.col(c).isNotNull() for c in cfg.M_COLS])
    return {
        "m_false_count": false_count,
        "m_available_count": available,
        "identity_false_rate": F.coalesce(
            F.try_divide(false_count.cast("double"), F.nullif(available, F.lit(0)).cast("double")), F.lit(0.0)
        ),
        "identity_completeness": available.cast("double") / F.lit(float(len(cfg.M_COLS))),
    }


def interaction_features() -> dict[str, Column]:
    """Products of amount deviation, recipient risk, velocity and failure rate; NULL propagates."""
    r = F.col("amount_vs_country_median")
    v = F.col("log_velocity_total")
    f = F.col("identity_false_rate")
    return {
        "amount_x_recipient_risk": r * F.col("recipient_risk"),
        "amount_x_identity_risk": r * f,
        "velocity_x_identity_risk": v * f,
        "amount_x_velocity": r * v,
    }


def match_flag_profile() -> dict[str, Column]:
    """True, false and missing flag counts and the match rate true / (true + false)."""
    false_count = count_true([F.col(c) == "F" for c in cfg.M_COLS])
    true_count = count_true([F.col(c) == "T" for c in cfg.M_COLS])
    missing = count_true([F.col(c).isNull() for c in cfg.M_COLS])
    return {
        "m_false_count": false_count,
        "m_true_count": true_count,
        "m_missing_count": missing,
        "m_match_rate": F.try_divide(
            true_count.cast("double"), F.nullif(true_count + false_count, F.lit(0)).cast("double")
        ),
    }


def counter_profile() -> dict[str, Column]:
    """Counter total (NULL as 0), maximum of non-NULL counters, and count of positive counters."""
    return {
        "c_total": _counter_total(),
        "c_max": F.greatest(*[F.col(c) for c in cfg.C_COLS]).cast("bigint"),
        "c_nonzero_count": count_true([F.col(c) > 0 for c in cfg.C_COLS]),
    }


def counter_total() -> Column:
    return _counter_total()


def false_flag_count() -> Column:
    return count_true([F.col(c) == "F" for c in cfg.M_COLS])
