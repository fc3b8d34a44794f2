SELECT TransactionID, ((coalesce(M1 = 'F', false))::INT + (coalesce(M2 = 'F', false))::INT + (coalesce(M3 = 'F', false))::INT + (coalesce(M4 = 'F', false))::INT + (coalesce(M5 = 'F', false))::INT + (coalesce(M6 = 'F', false))::INT)::BIGINT AS m_false_count, ((M1 IS NOT NULL)::INT + (M2 IS NOT NULL)::INT + (M3 IS NOT NULL)::INT + (M4 IS NOT NULL)::INT + (M5 IS NOT NULL)::INT + (M6 IS NOT NULL)::INT)::BIGINT AS m_available_count,
  coalesce(((coalesce(M1 = 'F', false))::INT + (coalesce(M2 = 'F', false))::INT + (coalesce(M3 = 'F', false))::INT + (coalesce(M4 = 'F', false))::INT + (coalesce(M5 = 'F', false))::INT + (coalesce(M6 = 'F', false))::INT)::DOUBLE / NULLIF((M1 IS NOT NULL)::INT + (M2 IS NOT NULL)::INT + (M3 IS NOT NULL)::INT + (M4 IS NOT NULL)::INT + (M5 IS NOT NULL)::INT + (M6 IS NOT NULL)::INT, 0), 0.0) AS identity_false_rate, ((M1 IS NOT NULL)::INT + (M2 IS NOT NULL)::INT + (M3 IS NOT NULL)::INT + (M4 IS NOT NULL)::INT + (M5 IS NOT NULL)::INT + (M6 IS NOT NULL)::INT)::DOUBLE / 6 AS identity_completeness FROM txn_test
