WITH t AS (SELECT TransactionID, TransactionDT, CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS TransactionAmt, country, currency, channel, card_type, card_bank, CASE WHEN isnan(card1) THEN NULL ELSE card1 END AS card1, CASE WHEN isnan(card2) THEN NULL ELSE card2 END AS card2, CASE WHEN isnan(card3) THEN NULL ELSE card3 END AS card3, CASE WHEN isnan(card5) THEN NULL ELSE card5 END AS card5, CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END AS addr1, CASE WHEN isnan(addr2) THEN NULL ELSE addr2 END AS addr2, CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END AS dist1, CASE WHEN isnan(dist2) THEN NULL ELSE dist2 END AS dist2, P_emaildomain, R_emaildomain, recipient_account_age_days, sender_prev_txn_count, C1, C2, C3, C4, C5, C6, C7, C8, CASE WHEN isnan(D1) THEN NULL ELSE D1 END AS D1, CASE WHEN isnan(D2) THEN NULL ELSE D2 END AS D2, CASE WHEN isnan(D3) THEN NULL ELSE D3 END AS D3, CASE WHEN isnan(D4) THEN NULL ELSE D4 END AS D4, CASE WHEN isnan(D5) THEN NULL ELSE D5 END AS D5, M1, M2, M3, M4, M5, M6, CASE WHEN isnan(V1) THEN NULL ELSE V1 END AS V1, CASE WHEN isnan(V2) THEN NULL ELSE V2 END AS V2, CASE WHEN isnan(V3) THEN NULL ELSE V3 END AS V3, CASE WHEN isnan(V4) THEN NULL ELSE V4 END AS V4, CASE WHEN isnan(V5) THEN NULL ELSE V5 END AS V5, CASE WHEN isnan(V6) THEN NULL ELSE V6 END AS V6, CASE WHEN isnan(V7) THEN NULL ELSE V7 END AS V7, CASE WHEN isnan(V8) THEN NULL ELSE V8 END AS V8, CASE WHEN isnan(V9) THEN NULL ELSE V9 END AS V9, CASE WHEN isnan(V10) THEN NULL ELSE V10 END AS V10, CASE WHEN isnan(V11) THEN NULL ELSE V11 END AS V11, CASE WHEN isnan(V12) THEN NULL ELSE V12 END AS V12, CASE WHEN isnan(V13) THEN NULL ELSE V13 END AS V13, CASE WHEN isnan(V14) THEN NULL ELSE V14 END AS V14, CASE WHEN isnan(V15) THEN NULL ELSE V15 END AS V15, CASE WHEN isnan(V16) THEN NULL ELSE V16 END AS V16, CASE WHEN isnan(V17) THEN NULL ELSE V17 END AS V17, CASE WHEN isnan(V18) THEN NULL ELSE V18 END AS V18, CASE WHEN isnan(V19) THEN NULL ELSE V19 END AS V19, CASE WHEN isnan(V20) THEN NULL ELSE V20 END AS V20, CASE WHEN isnan(flagged_for_review) THEN NULL ELSE flagged_for_review END AS flagged_for_review, isFraud FROM txn_train),
o AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) AS rk, count(*) OVER () AS n FROM t),
f AS (SELECT *, CASE WHEN rk <= (n * 4) // 5 THEN 'train' ELSE 'validation' END AS fold FROM o),
m AS (SELECT coalesce(median(TransactionDT) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_TransactionDT, coalesce(median(TransactionAmt) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_TransactionAmt, coalesce(median(card1) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_card1, coalesce(median(card2) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_card2, coalesce(median(card3) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_card3, coalesce(median(card5) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_card5, coalesce(median(addr1) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_addr1, coalesce(median(addr2) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_addr2, coalesce(median(dist1) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_dist1, coalesce(median(dist2) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_dist2, coalesce(median(D1) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_D1, coalesce(median(D2) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_D2, coalesce(median(D3) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_D3, coalesce(median(D4) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_D4, coalesce(median(D5) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_D5, coalesce(median(V1) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V1, coalesce(median(V2) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V2, coalesce(median(V3) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V3, coalesce(median(V4) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V4, coalesce(median(V5) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V5, coalesce(median(V6) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V6, coalesce(median(V7) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V7, coalesce(median(V8) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V8, coalesce(median(V9) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V9, coalesce(median(V10) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V10, coalesce(median(V11) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V11, coalesce(median(V12) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V12, coalesce(median(V13) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V13, coalesce(median(V14) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V14, coalesce(median(V15) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V15, coalesce(median(V16) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V16, coalesce(median(V17) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V17, coalesce(median(V18) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V18, coalesce(median(V19) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V19, coalesce(median(V20) FILTER (WHERE fold = 'train'), 0)::DOUBLE AS m_V20 FROM f)
SELECT TransactionID, coalesce(TransactionDT::DOUBLE, m_TransactionDT) AS TransactionDT, coalesce(TransactionAmt::DOUBLE, m_TransactionAmt) AS TransactionAmt, coalesce(card1::DOUBLE, m_card1) AS card1, coalesce(card2::DOUBLE, m_card2) AS card2, coalesce(card3::DOUBLE, m_card3) AS card3, coalesce(card5::DOUBLE, m_card5) AS card5, coalesce(addr1::DOUBLE, m_addr1) AS addr1, coalesce(addr2::DOUBLE, m_addr2) AS addr2, coalesce(dist1::DOUBLE, m_dist1) AS dist1, coalesce(dist2::DOUBLE, m_dist2) AS dist2, coalesce(D1::DOUBLE, m_D1) AS D1, coalesce(D2::DOUBLE, m_D2) AS D2, coalesce(D3::DOUBLE, m_D3) AS D3, coalesce(D4::DOUBLE, m_D4) AS D4, coalesce(D5::DOUBLE, m_D5) AS D5, coalesce(V1::DOUBLE, m_V1) AS V1, coalesce(V2::DOUBLE, m_V2) AS V2, coalesce(V3::DOUBLE, m_V3) AS V3, coalesce(V4::DOUBLE, m_V4) AS V4, coalesce(V5::DOUBLE, m_V5) AS V5, coalesce(V6::DOUBLE, m_V6) AS V6, coalesce(V7::DOUBLE, m_V7) AS V7, coalesce(V8::DOUBLE, m_V8) AS V8, coalesce(V9::DOUBLE, m_V9) AS V9, coalesce(V10::DOUBLE, m_V10) AS V10, coalesce(V11::DOUBLE, m_V11) AS V11, coalesce(V12::DOUBLE, m_V12) AS V12, coalesce(V13::DOUBLE, m_V13) AS V13, coalesce(V14::DOUBLE, m_V14) AS V14, coalesce(V15::DOUBLE, m_V15) AS V15, coalesce(V16::DOUBLE, m_V16) AS V16, coalesce(V17::DOUBLE, m_V17) AS V17, coalesce(V18::DOUBLE, m_V18) AS V18, coalesce(V19::DOUBLE, m_V19) AS V19, coalesce(V20::DOUBLE, m_V20) AS V20 FROM f CROSS JOIN m WHERE fold = 'validation'
