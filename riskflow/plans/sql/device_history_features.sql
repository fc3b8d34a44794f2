WITH t AS (
  SELECT TransactionID, TransactionDT, CASE WHEN isnan(card1) THEN NULL ELSE card1 END AS card1, isFraud FROM txn_train
  UNION ALL
  SELECT TransactionID, TransactionDT, CASE WHEN isnan(card1) THEN NULL ELSE card1 END, NULL FROM txn_test),
d AS (SELECT DISTINCT TransactionID, nullif(lower(regexp_replace(DeviceInfo, '^\s+|\s+$', '', 'g')), '') AS device FROM identity_sessions),
u AS (SELECT * FROM t JOIN d USING (TransactionID) WHERE device IS NOT NULL)
SELECT a.TransactionID, a.device, coalesce(a.TransactionDT - min(b.TransactionDT), 0)::BIGINT AS device_age_seconds,
  count(b.TransactionID)::BIGINT AS earlier_txns, count(DISTINCT b.card1)::BIGINT AS earlier_cards,
  avg(b.isFraud::DOUBLE) AS earlier_fraud_rate
FROM u a LEFT JOIN u b ON a.device = b.device AND b.TransactionDT < a.TransactionDT
GROUP BY a.TransactionID, a.device, a.TransactionDT
