"""Column roles, fixed constants and the model feature order.

Everything that names a column of the transaction or session feed lives here, so
that the operators stay generic over a schema and the feature order used in
training is the same one used in scoring.
"""

from __future__ import annotations

KEY = "TransactionID"
TIME = "TransactionDT"
AMOUNT = "TransactionAmt"
LABEL = "isFraud"
REVIEW_FLAG = "flagged_for_review"
COUNTRY = "country"
CHANNEL = "channel"
CARD_BANK = "card_bank"

# Counter, match-flag and session-attribute columns.
C_COLS = [f"C{i}" for i in range(1, 9)]
M_COLS = [f"M{i}" for i in range(1, 7)]
D_COLS = [f"D{i}" for i in range(1, 6)]
V_COLS = [f"V{i}" for i in range(1, 21)]
ID_NUMERIC_COLS = [f"id_{i:02d}" for i in range(1, 12)]
DEVICE_COLS = ["DeviceType", "DeviceInfo"]

SENDER_HISTORY = "sender_prev_txn_count"
RECIPIENT_AGE = "recipient_account_age_days"

# Categorical transaction columns that are frequency encoded, in schema order.
CATEGORICAL_COLS = [
    "country",
    "currency",
    "channel",
    "card_type",
    "card_bank",
    "P_emaildomain",
    "R_emaildomain",
]

# Columns a transaction table must have before it can be scored.
REQUIRED_SCORING_COLS = [KEY, AMOUNT, COUNTRY, CHANNEL, SENDER_HISTORY, RECIPIENT_AGE]

# The labelled transaction schema, in column order: (name, Spark SQL type).
TRANSACTION_SCHEMA = (
    [(KEY, "bigint"), (TIME, "bigint"), (AMOUNT, "double")]
    + [(c, "string") for c in ["country", "currency", "channel", "card_type", "card_bank"]]
    + [(c, "double") for c in ["card1", "card2", "card3", "card5", "addr1", "addr2", "dist1", "dist2"]]
    + [("P_emaildomain", "string"), ("R_emaildomain", "string")]
    + [(RECIPIENT_AGE, "bigint"), (SENDER_HISTORY, "bigint")]
    + [(c, "bigint") for c in C_COLS]
    + [(c, "double") for c in D_COLS]
    + [(c, "string") for c in M_COLS]
    + [(c, "double") for c in V_COLS]
    + [(REVIEW_FLAG, "double"), (LABEL, "int")]
)
UNLABELLED_SCHEMA = [f for f in TRANSACTION_SCHEMA if f[0] != LABEL]

SESSION_SCHEMA = (
    [(KEY, "bigint"), ("DeviceType", "string"), ("DeviceInfo", "string")]
    + [(c, "double") for c in ID_NUMERIC_COLS]
)

# Numeric transaction columns other than the key and the label, in schema order.
NUMERIC_PROFILE_COLS = [
    name for name, typ in TRANSACTION_SCHEMA if typ in ("bigint", "double") and name not in (KEY, LABEL)
]

# Raw transaction columns that pass straight into the model.
PASSTHROUGH_FEATURES = (
    [TIME, AMOUNT, "card1", "card2", "card3", "card5", "addr1", "addr2", "dist1", "dist2"]
    + D_COLS
    + V_COLS
)

# Per-transaction session aggregate columns, in output order.
SESSION_FEATURES = [
    "session_count",
    "devicetype_unique_count",
    "devicetype_missing_rate",
    "deviceinfo_unique_count",
    "deviceinfo_missing_rate",
    "id_numeric_missing_rate",
    "id_numeric_present_count",
] + [f"agg_{c}" for c in ID_NUMERIC_COLS]

# Derived behavioural features, in the order they are built.
DERIVED_FEATURES = [
    "log_transaction_amount",
    "amount_vs_country_median",
    "amount_vs_channel_median",
    "sender_maturity_score",
    "recipient_maturity_score",
    "recipient_risk",
    "velocity_mean",
    "velocity_max",
    "log_velocity_total",
    "m_false_count",
    "m_available_count",
    "identity_false_rate",
    "identity_completeness",
    "has_identity_record",
    "identity_table_completeness",
    "amount_x_recipient_risk",
    "amount_x_identity_risk",
    "velocity_x_identity_risk",
    "amount_x_velocity",
]

FREQUENCY_FEATURES = [f"{c}_freq" for c in CATEGORICAL_COLS]

# The 79 model inputs, in the order the model sees them.
MODEL_FEATURES = PASSTHROUGH_FEATURES + SESSION_FEATURES + DERIVED_FEATURES + FREQUENCY_FEATURES

# The engineered-feature list written next to a trained model: these names, in this order.
ENGINEERED_FEATURE_LIST = [
    "log_transaction_amount",
    "amount_vs_country_median",
    "amount_vs_channel_median",
    "sender_maturity_score",
    "recipient_maturity_score",
    "recipient_risk",
    "velocity_mean",
    "velocity_max",
    "log_velocity_total",
    "identity_false_rate",
    "identity_completeness",
    "m_false_count",
    "m_available_count",
    "session_count",
    "has_identity_record",
    "identity_table_completeness",
    "amount_x_recipient_risk",
    "amount_x_identity_risk",
    "velocity_x_identity_risk",
    "amount_x_velocity",
]

# Risk bands: lower score edges, inclusive, from the highest band down.
RISK_BANDS = [("Critical", 0.90), ("High", 0.70), ("Medium", 0.40)]
LOWEST_BAND = "Low"
BAND_ORDER = ["Low", "Medium", "High", "Critical"]

# Decision threshold used when no trained threshold is available.
FALLBACK_THRESHOLD = 0.75
CRITICAL_SCORE = 0.90

# Share of the labelled rows, latest in time, held out for validation.
VALIDATION_SHARE = 0.2

# Boosted-tree settings of the fraud model.
GBT_PARAMS = {
    "maxIter": 160,
    "maxDepth": 4,
    "stepSize": 0.06,
    "subsamplingRate": 0.85,
    "featureSubsetStrategy": "0.85",
    "maxBins": 256,
    "seed": 42,
}

# Missing-value tokens accepted in CSV input (the pandas default set).
CSV_MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def threshold_grid() -> list[float]:
    """The 91 decision thresholds from 0.05 to 0.95, as doubles.

    Built as 0.05 + i * (0.9 / 90) with the last point set to 0.95 exactly, which
    reproduces the floating-point grid of the published threshold table.
    """
    step = (0.95 - 0.05) / 90
    grid = [0.05 + i * step for i in range(90)]
    grid.append(0.95)
    return grid
