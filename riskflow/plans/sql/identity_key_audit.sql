WITH k AS (SELECT TransactionID, count(*) AS n FROM identity_sessions GROUP BY TransactionID)
SELECT coalesce(sum(n), 0)::BIGINT AS session_rows, count(*)::BIGINT AS distinct_transactions,
  (coalesce(sum(n), 0) - count(*))::BIGINT AS surplus_rows, count(*) FILTER (WHERE n >= 2)::BIGINT AS transactions_with_several
FROM k
