WITH u AS (SELECT TransactionID, TransactionDT AS t, CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS amt,
  CASE WHEN isnan(card1) THEN NULL ELSE card1 END AS card1 FROM txn_train
  UNION ALL SELECT TransactionID, TransactionDT, CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END,
  CASE WHEN isnan(card1) THEN NULL ELSE card1 END FROM txn_test),
w AS (SELECT a.TransactionID, count(b.TransactionID)::BIGINT AS card_txn_24h, coalesce(sum(b.amt), 0.0)::DOUBLE AS card_amount_24h
  FROM u a LEFT JOIN u b ON a.card1 = b.card1 AND ((b.t >= a.t - 86400 AND b.t < a.t) OR (b.t = a.t AND b.TransactionID < a.TransactionID))
  GROUP BY a.TransactionID),
p AS (SELECT TransactionID, t - lag(t) OVER (PARTITION BY card1 ORDER BY t, TransactionID) AS prev FROM u WHERE card1 IS NOT NULL)
SELECT w.TransactionID, w.card_txn_24h, w.card_amount_24h, p.prev::BIGINT AS seconds_since_prev FROM w LEFT JOIN p ON w.TransactionID = p.TransactionID
