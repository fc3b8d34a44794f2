WITH k AS (SELECT DISTINCT TransactionID FROM identity_sessions)
SELECT 'txn_train' AS source_table, count(*)::BIGINT AS rows, count(k.TransactionID)::BIGINT AS with_session,
  count(k.TransactionID)::DOUBLE / count(*) AS coverage
FROM txn_train t LEFT JOIN k ON t.TransactionID = k.TransactionID
UNION ALL
SELECT 'txn_test', count(*)::BIGINT, count(k.TransactionID)::BIGINT, count(k.TransactionID)::DOUBLE / count(*)
FROM txn_test t LEFT JOIN k ON t.TransactionID = k.TransactionID
