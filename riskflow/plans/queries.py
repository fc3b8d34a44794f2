"""Named jobs over a folder of workload tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``txn_train``, ``txn_test``, ``identity_sessions``, ``score_payloads``,
``txn_csv_lines``) and returns a lazy DataFrame with the job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.functions import features as ft
from riskflow.operators import identity as idn
from riskflow.operators import profiling as prof
from riskflow.operators.bursts import activity_bursts
from riskflow.operators.combinations import HIGH, LOW, signal_combinations
from riskflow.operators.domains import domain_corrections
from riskflow.operators.network import network_risk
from riskflow.operators.references import amount_features as _amount_features
from riskflow.operators.references import fit_amount_medians as _fit_amount_medians
from riskflow.operators.references import fit_category_frequencies as _fit_category_frequencies
from riskflow.operators.references import frequency_encode
from riskflow.plans.features import build_feature_matrix as _build_feature_matrix
from riskflow.sources.tables import Tables


# ---------------------------------------------------------------- segment and session reports


def channel_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Which channels carry the most fraud: rows, fraud rate and median amount per channel."""
    return prof.segment_fraud_rate(Tables(spark, folder).labelled(), cfg.CHANNEL)


def issuer_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Which card issuers carry the most fraud: rows, fraud rate and median amount per issuer."""
    return prof.segment_fraud_rate(Tables(spark, folder).labelled(), cfg.CARD_BANK)


def channel_risk_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: fraud rate, median amount, amount unusualness and mean session count."""
    t = Tables(spark, folder)
    return prof.channel_risk_slice(t.labelled(), t.sessions())


def identity_session_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 per-transaction session features over the whole session feed."""
    return idn.aggregate_sessions(Tables(spark, folder).sessions())


def identity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Session features of each unlabelled transaction, with no-session defaults."""
    t = Tables(spark, folder)
    return idn.identity_features(t.unlabelled(), t.sessions())


def identity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-transaction device-session profile."""
    return idn.identity_profile(Tables(spark, folder).sessions())


def device_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud history per cleaned device string, over labelled transactions linked through sessions."""
    t = Tables(spark, folder)
    return idn.device_reputation(t.labelled(), t.sessions())


def identity_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key granularity of the session feed."""
    return idn.identity_key_audit(Tables(spark, folder).sessions())


def identity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled and unlabelled transactions with at least one session."""
    t = Tables(spark, folder)
    return idn.identity_coverage({"txn_train": t.labelled(), "txn_test": t.unlabelled()}, t.sessions())


# ---------------------------------------------------------------- fitted references and features


def fit_amount_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Global, per-country and per-channel median amounts of the labelled rows."""
    return _fit_amount_medians(Tables(spark, folder).labelled())


def fit_category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each categorical value, NULL included, among labelled rows."""
    return _fit_category_frequencies(Tables(spark, folder).labelled())


def amount_features(spark: SparkSession, folder: str) -> DataFrame:
    """Log amount and amount relative to fitted medians, per unlabelled transaction."""
    t = Tables(spark, folder)
    medians = _fit_amount_medians(t.labelled())
    return _amount_features(t.unlabelled(), medians).select(
        cfg.KEY, "log_transaction_amount", "amount_vs_country_median", "amount_vs_channel_median")


def maturity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Sender and recipient maturity and recipient risk, per unlabelled transaction."""
    return Tables(spark, folder).unlabelled().select(
        cfg.KEY, *[c.alias(n) for n, c in ft.maturity_scores().items()])


def velocity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Counter summaries per unlabelled transaction."""
    return Tables(spark, folder).unlabelled().select(
        cfg.KEY, *[c.alias(n) for n, c in ft.velocity_features().items()])


def match_flag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Failed-match counts and rates per unlabelled transaction."""
    return Tables(spark, folder).unlabelled().select(
        cfg.KEY, *[c.alias(n) for n, c in ft.match_flag_features().items()])


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Products of amount deviation, recipient risk, velocity and match failure rate."""
    t = Tables(spark, folder)
    x = _amount_features(t.unlabelled(), _fit_amount_medians(t.labelled()))
    x = x.withColumns(ft.maturity_scores()).withColumns(ft.velocity_features()).withColumns(
        ft.match_flag_features())
    return x.select(cfg.KEY, *[c.alias(n) for n, c in ft.interaction_features().items()])


def frequency_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Each categorical of an unlabelled transaction encoded by its labelled share."""
    t = Tables(spark, folder)
    freqs = _fit_category_frequencies(t.labelled())
    return frequency_encode(t.unlabelled(), freqs).select(cfg.KEY, *cfg.FREQUENCY_FEATURES)


def build_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 79-column model feature table for labelled and unlabelled transactions."""
    t = Tables(spark, folder)
    return _build_feature_matrix(t.labelled(), t.unlabelled(), t.sessions())


# ---------------------------------------------------------------- exploratory profiles


def match_flag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """True, false and missing match flags and the match rate, per labelled transaction."""
    return Tables(spark, folder).labelled().select(
        cfg.KEY, *[c.alias(n) for n, c in ft.match_flag_profile().items()])


def counter_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counter total, maximum and positive count, per labelled transaction."""
    return Tables(spark, folder).labelled().select(
        cfg.KEY, *[c.alias(n) for n, c in ft.counter_profile().items()])


def amount_ratio_to_own_median(spark: SparkSession, folder: str) -> DataFrame:
    """Amount relative to its own country's and channel's median in the same table."""
    return prof.ratio_to_own_median(Tables(spark, folder).labelled()).select(
        cfg.KEY, "amt_vs_country_median", "amt_vs_channel_median")


def _amount_vs_own_country(labelled: DataFrame) -> DataFrame:
    return prof.ratio_to_own_median(labelled, groups=(cfg.COUNTRY,))


def amount_ratio_decile_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate across deciles of amount relative to its own country's median."""
    x = _amount_vs_own_country(Tables(spark, folder).labelled())
    return prof.decile_lift(x, F.col("amt_vs_country_median"))


def recipient_age_decile_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate across deciles of recipient account age."""
    return prof.decile_lift(Tables(spark, folder).labelled(), F.col(cfg.RECIPIENT_AGE))


def sender_history_decile_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate across deciles of the sender's earlier transaction count."""
    return prof.decile_lift(Tables(spark, folder).labelled(), F.col(cfg.SENDER_HISTORY))


def false_flag_decile_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate across deciles of the number of failed match flags."""
    return prof.decile_lift(Tables(spark, folder).labelled(), ft.false_flag_count())


def counter_total_decile_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate across deciles of the counter total."""
    return prof.decile_lift(Tables(spark, folder).labelled(), ft.counter_total())


def rank_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-count amount decile of each labelled transaction (NULL when the amount is missing)."""
    labelled = Tables(spark, folder).labelled()
    dec = prof.rank_deciles(labelled.select(cfg.KEY, cfg.AMOUNT), cfg.AMOUNT, out="amount_decile")
    missing = labelled.where(F.col(cfg.AMOUNT).isNull()).select(
        cfg.KEY, F.lit(None).cast("int").alias("amount_decile"))
    return dec.select(cfg.KEY, "amount_decile").unionByName(missing)


def percentile_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Average-rank percentile of each labelled amount, ascending and descending."""
    return prof.percentile_rank(Tables(spark, folder).labelled(), cfg.AMOUNT, prefix="amount_pct_rank")


def portfolio_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes, fraud rate and time ranges of the labelled and unlabelled periods."""
    t = Tables(spark, folder)
    return prof.portfolio_baseline(t.labelled(), t.unlabelled())


def review_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Leakage audit of the after-the-fact review flag."""
    t = Tables(spark, folder)
    return prof.review_flag_audit(t.labelled(), t.unlabelled())


def feature_class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missingness and class-conditional medians of every numeric transaction column."""
    return prof.feature_class_profile(Tables(spark, folder).labelled())


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the five workload tables, as stored."""
    t = Tables(spark, folder)
    names = ["txn_train", "txn_test", "identity_sessions", "score_payloads", "txn_csv_lines"]
    return prof.table_shapes({n: t.raw(n) for n in names})


def card_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud history per card1 account code in the labelled period."""
    return prof.card_reputation(Tables(spark, folder).labelled())


def email_domain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per cleaned payer e-mail domain and the raw spellings folded into it."""
    return prof.email_domain_profile(Tables(spark, folder).labelled())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount quantiles globally and per country."""
    return prof.approx_amount_quantiles(Tables(spark, folder).labelled())


def feature_drift_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability of each numeric input between the labelled and unlabelled periods."""
    t = Tables(spark, folder)
    columns = [n for n, typ in cfg.UNLABELLED_SCHEMA
               if typ in ("double", "bigint") and n not in (cfg.KEY, cfg.TIME, cfg.REVIEW_FLAG)]
    return prof.drift_psi(t.labelled(), t.unlabelled(), columns)


# ---------------------------------------------------------------- account behaviour


def rolling_card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Same-card transactions and amount in the previous 24 hours, and time since the previous one."""
    from riskflow.operators.velocity import rolling_card_velocity as _velocity

    t = Tables(spark, folder)
    cols = [cfg.KEY, cfg.TIME, cfg.AMOUNT, "card1"]
    return _velocity(t.labelled().select(*cols).unionByName(t.unlabelled().select(*cols)))


def shared_entity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of card1 accounts linked by a shared device."""
    from riskflow.operators.graph import shared_entity_components as _components

    t = Tables(spark, folder)
    cols = [cfg.KEY, "card1"]
    return _components(t.labelled().select(*cols).unionByName(t.unlabelled().select(*cols)), t.sessions())


def behavioural_signal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exploratory behavioural-signal report as one long table (section, item, metric, value).

    Sections: portfolio sizes and time order, session coverage and key
    granularity, review-flag leakage, fraud rate in the lowest and highest
    decile of five behavioural signals, and the strongest univariate columns.
    """
    from riskflow.operators.evaluation import univariate_screen

    t = Tables(spark, folder)
    labelled, unlabelled, sessions = t.labelled(), t.unlabelled(), t.sessions()

    def long(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
        # All metrics of a row are unpivoted together, so each summary is computed once.
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
            ["section", "item"], metrics, "metric", "value")

    base = prof.portfolio_baseline(labelled, unlabelled)
    sections = [
        long(base, "portfolio", F.lit(None), ["train_rows", "test_rows", "fraud_count", "fraud_rate",
                                              "train_dt_max", "test_dt_min"]),
        long(base.select(F.col("test_after_train").cast("int").alias("test_after_train")), "portfolio",
             F.lit(None), ["test_after_train"]),
        long(idn.identity_coverage({"txn_train": labelled, "txn_test": unlabelled}, sessions), "session_coverage",
             F.col("source_table"), ["rows", "with_session", "coverage"]),
        long(idn.identity_key_audit(sessions), "session_keys", F.lit(None),
             ["session_rows", "distinct_transactions", "surplus_rows", "transactions_with_several"]),
        long(prof.review_flag_audit(labelled, unlabelled), "review_flag",
             F.concat_ws(":", "source_table", F.coalesce(F.col("flag_value").cast("string"), F.lit("null"))),
             ["n", "share", "fraud_rate"]),
    ]
    signals = {
        "amount_vs_country_median": (_amount_vs_own_country(labelled), F.col("amt_vs_country_median")),
        "recipient_account_age_days": (labelled, F.col(cfg.RECIPIENT_AGE)),
        "sender_prev_txn_count": (labelled, F.col(cfg.SENDER_HISTORY)),
        "m_false_count": (labelled, ft.false_flag_count()),
        "c_total": (labelled, ft.counter_total()),
    }
    for name, (df, value) in signals.items():
        lift = prof.decile_lift(df, value)
        sections.append(long(lift, f"decile_lift:{name}", F.col("decile"), ["n", "fraud_rate", "value_min",
                                                                             "value_max"]))
    top = univariate_screen(labelled).orderBy(F.col("best_univariate_ap").desc(), F.col("feature")).limit(15)
    sections.append(long(top, "univariate_screen", F.col("feature"), ["best_univariate_ap"]))
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


# ---------------------------------------------------------------- history and behaviour over time


# ---------------------------------------------------------------- networks and combinations


def risk_signal_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate of every combination of five moderate signals, beside the best that its parts reach."""
    labelled = _amount_vs_own_country(Tables(spark, folder).labelled())
    return signal_combinations(labelled, {
        "large_amount": (F.col("amt_vs_country_median"), HIGH),
        "high_velocity": (ft.counter_total(), HIGH),
        "weak_identity": (ft.false_flag_count(), HIGH),
        "new_recipient": (F.col(cfg.RECIPIENT_AGE), LOW),
        "new_sender": (F.col(cfg.SENDER_HISTORY), LOW),
    })
