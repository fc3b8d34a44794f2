SELECT TransactionID, ((coalesce(M1 = 'F', false))::INT + (coalesce(M2 = 'F', false))::INT + (coalesce(M3 = 'F', false))::INT + (coalesce(M4 = 'F', false))::INT + (coalesce(M5 = 'F', false))::INT + (coalesce(M6 = 'F', false))::INT)::BIGINT AS m_false_count, ((coalesce(M1 = 'T', false))::INT + (coalesce(M2 = 'T', false))::INT + (coalesce(M3 = 'T', false))::INT + (coalesce(M4 = 'T', false))::INT + (coalesce(M5 = 'T', false))::INT + (coalesce(M6 = 'T', false))::INT)::BIGINT AS m_true_count, ((M1 IS NULL)::INT + (M2 IS NULL)::INT + (M3 IS NULL)::INT + (M4 IS NULL)::INT + (M5 IS NULL)::INT + (M6 IS NULL)::INT)::BIGINT AS m_missing_count,
  ((coalesce(M1 = 'T', false))::INT + (coalesce(M2 = 'T', false))::INT + (coalesce(M3 = 'T', false))::INT + (coalesce(M4 = 'T', false))::INT + (coalesce(M5 = 'T', false))::INT + (coalesce(M6 = 'T', false))::INT)::DOUBLE / NULLIF(((coalesce(M1 = 'T', false))::INT + (coalesce(M2 = 'T', false))::INT + (coalesce(M3 = 'T', false))::INT + (coalesce(M4 = 'T', false))::INT + (coalesce(M5 = 'T', false))::INT + (coalesce(M6 = 'T', false))::INT) + ((coalesce(M1 = 'F', false))::INT + (coalesce(M2 = 'F', false))::INT + (coalesce(M3 = 'F', false))::INT + (coalesce(M4 = 'F', false))::INT + (coalesce(M5 = 'F', false))::INT + (coalesce(M6 = 'F', false))::INT), 0) AS m_match_rate FROM txn_train
