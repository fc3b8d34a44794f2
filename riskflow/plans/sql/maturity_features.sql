SELECT TransactionID, ln(1 + (CASE WHEN sender_prev_txn_count IS NULL OR sender_prev_txn_count < 0 THEN 0 ELSE sender_prev_txn_count END)::DOUBLE) AS sender_maturity_score,
  ln(1 + (CASE WHEN recipient_account_age_days IS NULL OR recipient_account_age_days < 0 THEN 0 ELSE recipient_account_age_days END)::DOUBLE) AS recipient_maturity_score,
  1.0 / ((CASE WHEN recipient_account_age_days IS NULL OR recipient_account_age_days < 0 THEN 0 ELSE recipient_account_age_days END)::DOUBLE + 1) AS recipient_risk FROM txn_test
