WITH t AS (SELECT TransactionID, TransactionDT, CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS TransactionAmt, country, currency, channel, card_type, card_bank, CASE WHEN isnan(card1) THEN NULL ELSE card1 END AS card1, CASE WHEN isnan(card2) THEN NULL ELSE card2 END AS card2, CASE WHEN isnan(card3) THEN NULL ELSE card3 END AS card3, CASE WHEN isnan(card5) THEN NULL ELSE card5 END AS card5, CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END AS addr1, CASE WHEN isnan(addr2) THEN NULL ELSE addr2 END AS addr2, CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END AS dist1, CASE WHEN isnan(dist2) THEN NULL ELSE dist2 END AS dist2, P_emaildomain, R_emaildomain, recipient_account_age_days, sender_prev_txn_count, C1, C2, C3, C4, C5, C6, C7, C8, CASE WHEN isnan(D1) THEN NULL ELSE D1 END AS D1, CASE WHEN isnan(D2) THEN NULL ELSE D2 END AS D2, CASE WHEN isnan(D3) THEN NULL ELSE D3 END AS D3, CASE WHEN isnan(D4) THEN NULL ELSE D4 END AS D4, CASE WHEN isnan(D5) THEN NULL ELSE D5 END AS D5, M1, M2, M3, M4, M5, M6, CASE WHEN isnan(V1) THEN NULL ELSE V1 END AS V1, CASE WHEN isnan(V2) THEN NULL ELSE V2 END AS V2, CASE WHEN isnan(V3) THEN NULL ELSE V3 END AS V3, CASE WHEN isnan(V4) THEN NULL ELSE V4 END AS V4, CASE WHEN isnan(V5) THEN NULL ELSE V5 END AS V5, CASE WHEN isnan(V6) THEN NULL ELSE V6 END AS V6, CASE WHEN isnan(V7) THEN NULL ELSE V7 END AS V7, CASE WHEN isnan(V8) THEN NULL ELSE V8 END AS V8, CASE WHEN isnan(V9) THEN NULL ELSE V9 END AS V9, CASE WHEN isnan(V10) THEN NULL ELSE V10 END AS V10, CASE WHEN isnan(V11) THEN NULL ELSE V11 END AS V11, CASE WHEN isnan(V12) THEN NULL ELSE V12 END AS V12, CASE WHEN isnan(V13) THEN NULL ELSE V13 END AS V13, CASE WHEN isnan(V14) THEN NULL ELSE V14 END AS V14, CASE WHEN isnan(V15) THEN NULL ELSE V15 END AS V15, CASE WHEN isnan(V16) THEN NULL ELSE V16 END AS V16, CASE WHEN isnan(V17) THEN NULL ELSE V17 END AS V17, CASE WHEN isnan(V18) THEN NULL ELSE V18 END AS V18, CASE WHEN isnan(V19) THEN NULL ELSE V19 END AS V19, CASE WHEN isnan(V20) THEN NULL ELSE V20 END AS V20, CASE WHEN isnan(flagged_for_review) THEN NULL ELSE flagged_for_review END AS flagged_for_review, isFraud FROM txn_train)
SELECT 'TransactionDT' AS feature, 100.0 * avg((TransactionDT IS NULL)::INT::DOUBLE) AS missing_pct, (median(TransactionDT) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(TransactionDT) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'TransactionAmt' AS feature, 100.0 * avg((TransactionAmt IS NULL)::INT::DOUBLE) AS missing_pct, (median(TransactionAmt) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(TransactionAmt) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'card1' AS feature, 100.0 * avg((card1 IS NULL)::INT::DOUBLE) AS missing_pct, (median(card1) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(card1) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'card2' AS feature, 100.0 * avg((card2 IS NULL)::INT::DOUBLE) AS missing_pct, (median(card2) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(card2) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'card3' AS feature, 100.0 * avg((card3 IS NULL)::INT::DOUBLE) AS missing_pct, (median(card3) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(card3) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'card5' AS feature, 100.0 * avg((card5 IS NULL)::INT::DOUBLE) AS missing_pct, (median(card5) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(card5) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'addr1' AS feature, 100.0 * avg((addr1 IS NULL)::INT::DOUBLE) AS missing_pct, (median(addr1) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(addr1) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'addr2' AS feature, 100.0 * avg((addr2 IS NULL)::INT::DOUBLE) AS missing_pct, (median(addr2) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(addr2) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'dist1' AS feature, 100.0 * avg((dist1 IS NULL)::INT::DOUBLE) AS missing_pct, (median(dist1) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(dist1) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'dist2' AS feature, 100.0 * avg((dist2 IS NULL)::INT::DOUBLE) AS missing_pct, (median(dist2) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(dist2) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'recipient_account_age_days' AS feature, 100.0 * avg((recipient_account_age_days IS NULL)::INT::DOUBLE) AS missing_pct, (median(recipient_account_age_days) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(recipient_account_age_days) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'sender_prev_txn_count' AS feature, 100.0 * avg((sender_prev_txn_count IS NULL)::INT::DOUBLE) AS missing_pct, (median(sender_prev_txn_count) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(sender_prev_txn_count) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'C1' AS feature, 100.0 * avg((C1 IS NULL)::INT::DOUBLE) AS missing_pct, (median(C1) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(C1) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'C2' AS feature, 100.0 * avg((C2 IS NULL)::INT::DOUBLE) AS missing_pct, (median(C2) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(C2) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'C3' AS feature, 100.0 * avg((C3 IS NULL)::INT::DOUBLE) AS missing_pct, (median(C3) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(C3) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'C4' AS feature, 100.0 * avg((C4 IS NULL)::INT::DOUBLE) AS missing_pct, (median(C4) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(C4) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'C5' AS feature, 100.0 * avg((C5 IS NULL)::INT::DOUBLE) AS missing_pct, (median(C5) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(C5) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'C6' AS feature, 100.0 * avg((C6 IS NULL)::INT::DOUBLE) AS missing_pct, (median(C6) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(C6) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'C7' AS feature, 100.0 * avg((C7 IS NULL)::INT::DOUBLE) AS missing_pct, (median(C7) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(C7) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'C8' AS feature, 100.0 * avg((C8 IS NULL)::INT::DOUBLE) AS missing_pct, (median(C8) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(C8) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'D1' AS feature, 100.0 * avg((D1 IS NULL)::INT::DOUBLE) AS missing_pct, (median(D1) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(D1) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'D2' AS feature, 100.0 * avg((D2 IS NULL)::INT::DOUBLE) AS missing_pct, (median(D2) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(D2) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'D3' AS feature, 100.0 * avg((D3 IS NULL)::INT::DOUBLE) AS missing_pct, (median(D3) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(D3) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'D4' AS feature, 100.0 * avg((D4 IS NULL)::INT::DOUBLE) AS missing_pct, (median(D4) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(D4) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'D5' AS feature, 100.0 * avg((D5 IS NULL)::INT::DOUBLE) AS missing_pct, (median(D5) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(D5) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V1' AS feature, 100.0 * avg((V1 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V1) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V1) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V2' AS feature, 100.0 * avg((V2 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V2) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V2) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V3' AS feature, 100.0 * avg((V3 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V3) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V3) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V4' AS feature, 100.0 * avg((V4 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V4) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V4) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V5' AS feature, 100.0 * avg((V5 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V5) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V5) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V6' AS feature, 100.0 * avg((V6 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V6) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V6) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V7' AS feature, 100.0 * avg((V7 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V7) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V7) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V8' AS feature, 100.0 * avg((V8 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V8) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V8) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V9' AS feature, 100.0 * avg((V9 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V9) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V9) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V10' AS feature, 100.0 * avg((V10 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V10) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V10) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V11' AS feature, 100.0 * avg((V11 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V11) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V11) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V12' AS feature, 100.0 * avg((V12 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V12) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V12) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V13' AS feature, 100.0 * avg((V13 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V13) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V13) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V14' AS feature, 100.0 * avg((V14 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V14) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V14) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V15' AS feature, 100.0 * avg((V15 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V15) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V15) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V16' AS feature, 100.0 * avg((V16 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V16) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V16) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V17' AS feature, 100.0 * avg((V17 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V17) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V17) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V18' AS feature, 100.0 * avg((V18 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V18) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V18) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V19' AS feature, 100.0 * avg((V19 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V19) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V19) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'V20' AS feature, 100.0 * avg((V20 IS NULL)::INT::DOUBLE) AS missing_pct, (median(V20) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(V20) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
UNION ALL
SELECT 'flagged_for_review' AS feature, 100.0 * avg((flagged_for_review IS NULL)::INT::DOUBLE) AS missing_pct, (median(flagged_for_review) FILTER (WHERE isFraud = 0))::DOUBLE AS legit_median, (median(flagged_for_review) FILTER (WHERE isFraud = 1))::DOUBLE AS fraud_median FROM t
