WITH t AS (SELECT TransactionID, TransactionDT, CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS TransactionAmt, country, currency, channel, card_type, card_bank, CASE WHEN isnan(card1) THEN NULL ELSE card1 END AS card1, CASE WHEN isnan(card2) THEN NULL ELSE card2 END AS card2, CASE WHEN isnan(card3) THEN NULL ELSE card3 END AS card3, CASE WHEN isnan(card5) THEN NULL ELSE card5 END AS card5, CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END AS addr1, CASE WHEN isnan(addr2) THEN NULL ELSE addr2 END AS addr2, CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END AS dist1, CASE WHEN isnan(dist2) THEN NULL ELSE dist2 END AS dist2, P_emaildomain, R_emaildomain, recipient_account_age_days, sender_prev_txn_count, C1, C2, C3, C4, C5, C6, C7, C8, CASE WHEN isnan(D1) THEN NULL ELSE D1 END AS D1, CASE WHEN isnan(D2) THEN NULL ELSE D2 END AS D2, CASE WHEN isnan(D3) THEN NULL ELSE D3 END AS D3, CASE WHEN isnan(D4) THEN NULL ELSE D4 END AS D4, CASE WHEN isnan(D5) THEN NULL ELSE D5 END AS D5, M1, M2, M3, M4, M5, M6, CASE WHEN isnan(V1) THEN NULL ELSE V1 END AS V1, CASE WHEN isnan(V2) THEN NULL ELSE V2 END AS V2, CASE WHEN isnan(V3) THEN NULL ELSE V3 END AS V3, CASE WHEN isnan(V4) THEN NULL ELSE V4 END AS V4, CASE WHEN isnan(V5) THEN NULL ELSE V5 END AS V5, CASE WHEN isnan(V6) THEN NULL ELSE V6 END AS V6, CASE WHEN isnan(V7) THEN NULL ELSE V7 END AS V7, CASE WHEN isnan(V8) THEN NULL ELSE V8 END AS V8, CASE WHEN isnan(V9) THEN NULL ELSE V9 END AS V9, CASE WHEN isnan(V10) THEN NULL ELSE V10 END AS V10, CASE WHEN isnan(V11) THEN NULL ELSE V11 END AS V11, CASE WHEN isnan(V12) THEN NULL ELSE V12 END AS V12, CASE WHEN isnan(V13) THEN NULL ELSE V13 END AS V13, CASE WHEN isnan(V14) THEN NULL ELSE V14 END AS V14, CASE WHEN isnan(V15) THEN NULL ELSE V15 END AS V15, CASE WHEN isnan(V16) THEN NULL ELSE V16 END AS V16, CASE WHEN isnan(V17) THEN NULL ELSE V17 END AS V17, CASE WHEN isnan(V18) THEN NULL ELSE V18 END AS V18, CASE WHEN isnan(V19) THEN NULL ELSE V19 END AS V19, CASE WHEN isnan(V20) THEN NULL ELSE V20 END AS V20, CASE WHEN isnan(flagged_for_review) THEN NULL ELSE flagged_for_review END AS flagged_for_review, isFraud FROM txn_train),
g AS (SELECT median(TransactionAmt) AS gm FROM t),
cm AS (SELECT country, median(TransactionAmt) AS m FROM t WHERE country IS NOT NULL GROUP BY country),
hm AS (SELECT channel, median(TransactionAmt) AS m FROM t WHERE channel IS NOT NULL GROUP BY channel), u AS (SELECT TransactionID, TransactionDT, CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS TransactionAmt, country, currency, channel, card_type, card_bank, CASE WHEN isnan(card1) THEN NULL ELSE card1 END AS card1, CASE WHEN isnan(card2) THEN NULL ELSE card2 END AS card2, CASE WHEN isnan(card3) THEN NULL ELSE card3 END AS card3, CASE WHEN isnan(card5) THEN NULL ELSE card5 END AS card5, CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END AS addr1, CASE WHEN isnan(addr2) THEN NULL ELSE addr2 END AS addr2, CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END AS dist1, CASE WHEN isnan(dist2) THEN NULL ELSE dist2 END AS dist2, P_emaildomain, R_emaildomain, recipient_account_age_days, sender_prev_txn_count, C1, C2, C3, C4, C5, C6, C7, C8, CASE WHEN isnan(D1) THEN NULL ELSE D1 END AS D1, CASE WHEN isnan(D2) THEN NULL ELSE D2 END AS D2, CASE WHEN isnan(D3) THEN NULL ELSE D3 END AS D3, CASE WHEN isnan(D4) THEN NULL ELSE D4 END AS D4, CASE WHEN isnan(D5) THEN NULL ELSE D5 END AS D5, M1, M2, M3, M4, M5, M6, CASE WHEN isnan(V1) THEN NULL ELSE V1 END AS V1, CASE WHEN isnan(V2) THEN NULL ELSE V2 END AS V2, CASE WHEN isnan(V3) THEN NULL ELSE V3 END AS V3, CASE WHEN isnan(V4) THEN NULL ELSE V4 END AS V4, CASE WHEN isnan(V5) THEN NULL ELSE V5 END AS V5, CASE WHEN isnan(V6) THEN NULL ELSE V6 END AS V6, CASE WHEN isnan(V7) THEN NULL ELSE V7 END AS V7, CASE WHEN isnan(V8) THEN NULL ELSE V8 END AS V8, CASE WHEN isnan(V9) THEN NULL ELSE V9 END AS V9, CASE WHEN isnan(V10) THEN NULL ELSE V10 END AS V10, CASE WHEN isnan(V11) THEN NULL ELSE V11 END AS V11, CASE WHEN isnan(V12) THEN NULL ELSE V12 END AS V12, CASE WHEN isnan(V13) THEN NULL ELSE V13 END AS V13, CASE WHEN isnan(V14) THEN NULL ELSE V14 END AS V14, CASE WHEN isnan(V15) THEN NULL ELSE V15 END AS V15, CASE WHEN isnan(V16) THEN NULL ELSE V16 END AS V16, CASE WHEN isnan(V17) THEN NULL ELSE V17 END AS V17, CASE WHEN isnan(V18) THEN NULL ELSE V18 END AS V18, CASE WHEN isnan(V19) THEN NULL ELSE V19 END AS V19, CASE WHEN isnan(V20) THEN NULL ELSE V20 END AS V20, CASE WHEN isnan(flagged_for_review) THEN NULL ELSE flagged_for_review END AS flagged_for_review FROM txn_test), x AS (SELECT u.*, u.TransactionAmt / NULLIF(coalesce(cm.m, g.gm), 0) AS amount_vs_country_median,
  u.TransactionAmt / NULLIF(coalesce(hm.m, g.gm), 0) AS amount_vs_channel_median
  FROM u CROSS JOIN g LEFT JOIN cm ON u.country = cm.country LEFT JOIN hm ON u.channel = hm.channel)
SELECT TransactionID, ln(1 + CASE WHEN TransactionAmt < 0 THEN 0 ELSE TransactionAmt END) AS log_transaction_amount,
  amount_vs_country_median, amount_vs_channel_median FROM x
