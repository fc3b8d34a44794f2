SELECT TransactionID, (coalesce(C1, 0) + coalesce(C2, 0) + coalesce(C3, 0) + coalesce(C4, 0) + coalesce(C5, 0) + coalesce(C6, 0) + coalesce(C7, 0) + coalesce(C8, 0))::BIGINT AS c_total, greatest(C1, C2, C3, C4, C5, C6, C7, C8)::BIGINT AS c_max,
  ((coalesce(C1 > 0, false))::INT + (coalesce(C2 > 0, false))::INT + (coalesce(C3 > 0, false))::INT + (coalesce(C4 > 0, false))::INT + (coalesce(C5 > 0, false))::INT + (coalesce(C6 > 0, false))::INT + (coalesce(C7 > 0, false))::INT + (coalesce(C8 > 0, false))::INT)::BIGINT AS c_nonzero_count FROM txn_train
