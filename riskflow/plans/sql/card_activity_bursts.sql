WITH t AS (
  SELECT TransactionID, TransactionDT, card1, country, CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS amount,
    isFraud FROM txn_train
  UNION ALL
  SELECT TransactionID, TransactionDT, card1, country, CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END, NULL FROM txn_test),
c AS (SELECT country, median(amount) AS m FROM t WHERE isFraud IS NOT NULL AND country IS NOT NULL GROUP BY country),
g AS (SELECT median(amount) AS m FROM t WHERE isFraud IS NOT NULL),
r AS (
  SELECT t.card1, t.TransactionDT AS dt, t.isFraud, t.amount / nullif(coalesce(c.m, g.m), 0) AS ratio,
    CASE WHEN t.TransactionDT - lag(t.TransactionDT) OVER (PARTITION BY t.card1 ORDER BY t.TransactionDT) <= 3600 THEN 0 ELSE 1 END AS apart,
    t.TransactionID
  FROM t CROSS JOIN g LEFT JOIN c ON t.country = c.country WHERE t.card1 IS NOT NULL AND NOT isnan(t.card1)),
b AS (SELECT *, sum(apart) OVER (PARTITION BY card1 ORDER BY dt) AS burst FROM r)
SELECT card1, min(dt)::BIGINT AS burst_start, (max(dt) - min(dt))::BIGINT AS length_seconds, count(*)::BIGINT AS txns,
  coalesce(sum(ratio), 0.0)::DOUBLE AS amount_ratio_total, avg(isFraud::DOUBLE) AS fraud_rate
FROM b GROUP BY card1, burst
