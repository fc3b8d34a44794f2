WITH a AS (SELECT count(*)::BIGINT AS train_rows, count(*) FILTER (WHERE isFraud = 1)::BIGINT AS fraud_count,
  min(TransactionDT)::BIGINT AS train_dt_min, max(TransactionDT)::BIGINT AS train_dt_max FROM txn_train),
b AS (SELECT count(*)::BIGINT AS test_rows, min(TransactionDT)::BIGINT AS test_dt_min, max(TransactionDT)::BIGINT AS test_dt_max FROM txn_test)
SELECT train_rows, test_rows, fraud_count, fraud_count::DOUBLE / train_rows AS fraud_rate, train_dt_min, train_dt_max, test_dt_min, test_dt_max,
  test_dt_min > train_dt_max AS test_after_train FROM a CROSS JOIN b
