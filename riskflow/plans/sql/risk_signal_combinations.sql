WITH t AS (SELECT *, CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS amt FROM txn_train),
m AS (SELECT country, median(amt) AS m FROM t WHERE country IS NOT NULL GROUP BY country),
w AS (SELECT TransactionID, isFraud, amt / NULLIF(m, 0) AS large_amount,
  coalesce(list_sum([C1, C2, C3, C4, C5, C6, C7, C8]), 0) AS high_velocity,
  len(list_filter([M1, M2, M3, M4, M5, M6], lambda x: x = 'F')) AS weak_identity,
  recipient_account_age_days AS new_recipient, sender_prev_txn_count AS new_sender FROM t LEFT JOIN m USING (country)),
l AS (SELECT TransactionID, isFraud, unnest(['large_amount', 'high_velocity', 'weak_identity', 'new_recipient', 'new_sender']) AS signal,
  unnest([large_amount, high_velocity, weak_identity, new_recipient, new_sender]::DOUBLE[]) AS v FROM w),
r AS (SELECT *, row_number() OVER (PARTITION BY signal ORDER BY v, TransactionID) AS rk, count(*) OVER (PARTITION BY signal) AS n
  FROM l WHERE v IS NOT NULL),
d AS (SELECT *, CASE WHEN n <= 1 THEN 0 ELSE greatest(0, (10 * (rk - 1) + (n - 1) - 1) // (n - 1) - 1) END AS decile FROM r),
e AS (SELECT signal, min(v) FILTER (decile = 9) AS top, max(v) FILTER (decile = 0) AS bottom FROM d GROUP BY signal),
f AS (SELECT TransactionID, isFraud, list(signal) FILTER (CASE WHEN signal LIKE 'new%' THEN v <= bottom ELSE v >= top END) AS shown
  FROM l LEFT JOIN e USING (signal) GROUP BY ALL),
s AS (SELECT b, list_filter(['high_velocity', 'large_amount', 'new_recipient', 'new_sender', 'weak_identity'], lambda x, i: (b >> (i - 1)::INTEGER) & 1 = 1) AS names
  FROM (SELECT range::INTEGER AS b FROM range(32))),
c AS (SELECT b, names, count(TransactionID) AS n, count(*) FILTER (isFraud = 1) AS fraud_count
  FROM s LEFT JOIN f ON list_has_all(coalesce(shown, []), names) GROUP BY b, names)
SELECT array_to_string(c.names, '+') AS signals, c.n::BIGINT AS n, c.fraud_count::BIGINT AS fraud_count,
  c.fraud_count / NULLIF(c.n, 0) AS fraud_rate, max(p.fraud_count / NULLIF(p.n, 0)) AS best_part_rate
FROM c JOIN c AS p ON p.b & c.b = p.b AND bit_count(p.b) = bit_count(c.b) - 1 GROUP BY ALL
