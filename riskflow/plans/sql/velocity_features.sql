SELECT TransactionID, (coalesce(C1, 0) + coalesce(C2, 0) + coalesce(C3, 0) + coalesce(C4, 0) + coalesce(C5, 0) + coalesce(C6, 0) + coalesce(C7, 0) + coalesce(C8, 0))::DOUBLE / 8 AS velocity_mean,
  greatest(coalesce(C1, 0), coalesce(C2, 0), coalesce(C3, 0), coalesce(C4, 0), coalesce(C5, 0), coalesce(C6, 0), coalesce(C7, 0), coalesce(C8, 0))::DOUBLE AS velocity_max,
  ln(1 + greatest((coalesce(C1, 0) + coalesce(C2, 0) + coalesce(C3, 0) + coalesce(C4, 0) + coalesce(C5, 0) + coalesce(C6, 0) + coalesce(C7, 0) + coalesce(C8, 0))::DOUBLE, 0)) AS log_velocity_total FROM txn_test
