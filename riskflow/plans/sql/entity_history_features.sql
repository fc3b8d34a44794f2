WITH t AS (
  SELECT TransactionID, TransactionDT, CASE WHEN isnan(card1) THEN NULL ELSE card1 END AS card1,
    nullif(lower(regexp_replace(P_emaildomain, '^\s+|\s+$', '', 'g')), '') AS payer, nullif(lower(regexp_replace(R_emaildomain, '^\s+|\s+$', '', 'g')), '') AS recipient, channel, isFraud FROM txn_train
  UNION ALL
  SELECT TransactionID, TransactionDT, CASE WHEN isnan(card1) THEN NULL ELSE card1 END,
    nullif(lower(regexp_replace(P_emaildomain, '^\s+|\s+$', '', 'g')), ''), nullif(lower(regexp_replace(R_emaildomain, '^\s+|\s+$', '', 'g')), ''), channel, NULL FROM txn_test)
SELECT TransactionID
  , CASE WHEN card1 IS NULL THEN 0 ELSE count(isFraud) OVER w_card1 END::BIGINT AS card1_seen
  , CASE WHEN card1 IS NULL THEN NULL ELSE avg(isFraud::DOUBLE) OVER w_card1 END AS card1_fraud_rate
  , CASE WHEN payer IS NULL THEN 0 ELSE count(isFraud) OVER w_payer_domain END::BIGINT AS payer_domain_seen
  , CASE WHEN payer IS NULL THEN NULL ELSE avg(isFraud::DOUBLE) OVER w_payer_domain END AS payer_domain_fraud_rate
  , CASE WHEN recipient IS NULL THEN 0 ELSE count(isFraud) OVER w_recipient_domain END::BIGINT AS recipient_domain_seen
  , CASE WHEN recipient IS NULL THEN NULL ELSE avg(isFraud::DOUBLE) OVER w_recipient_domain END AS recipient_domain_fraud_rate
  , CASE WHEN channel IS NULL THEN 0 ELSE count(isFraud) OVER w_channel END::BIGINT AS channel_seen
  , CASE WHEN channel IS NULL THEN NULL ELSE avg(isFraud::DOUBLE) OVER w_channel END AS channel_fraud_rate
FROM t
WINDOW w_card1 AS (PARTITION BY card1 ORDER BY TransactionDT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  w_payer_domain AS (PARTITION BY payer ORDER BY TransactionDT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  w_recipient_domain AS (PARTITION BY recipient ORDER BY TransactionDT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  w_channel AS (PARTITION BY channel ORDER BY TransactionDT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
