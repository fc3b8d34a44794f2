WITH s AS (SELECT TransactionID, DeviceType, DeviceInfo, CASE WHEN isnan(id_01) THEN NULL ELSE id_01 END AS id_01, CASE WHEN isnan(id_02) THEN NULL ELSE id_02 END AS id_02, CASE WHEN isnan(id_03) THEN NULL ELSE id_03 END AS id_03, CASE WHEN isnan(id_04) THEN NULL ELSE id_04 END AS id_04, CASE WHEN isnan(id_05) THEN NULL ELSE id_05 END AS id_05, CASE WHEN isnan(id_06) THEN NULL ELSE id_06 END AS id_06, CASE WHEN isnan(id_07) THEN NULL ELSE id_07 END AS id_07, CASE WHEN isnan(id_08) THEN NULL ELSE id_08 END AS id_08, CASE WHEN isnan(id_09) THEN NULL ELSE id_09 END AS id_09, CASE WHEN isnan(id_10) THEN NULL ELSE id_10 END AS id_10, CASE WHEN isnan(id_11) THEN NULL ELSE id_11 END AS id_11 FROM identity_sessions),
k AS (SELECT TransactionID FROM txn_test),
a AS (SELECT TransactionID,
  count(*)::BIGINT AS session_count,
  count(DISTINCT DeviceType)::BIGINT AS devicetype_unique_count,
  avg(CASE WHEN DeviceType IS NULL THEN 1 ELSE 0 END)::DOUBLE AS devicetype_missing_rate,
  count(DISTINCT DeviceInfo)::BIGINT AS deviceinfo_unique_count,
  avg(CASE WHEN DeviceInfo IS NULL THEN 1 ELSE 0 END)::DOUBLE AS deviceinfo_missing_rate,
  avg(((id_01 IS NULL)::INT + (id_02 IS NULL)::INT + (id_03 IS NULL)::INT + (id_04 IS NULL)::INT + (id_05 IS NULL)::INT + (id_06 IS NULL)::INT + (id_07 IS NULL)::INT + (id_08 IS NULL)::INT + (id_09 IS NULL)::INT + (id_10 IS NULL)::INT + (id_11 IS NULL)::INT)::DOUBLE / 11) AS id_numeric_missing_rate,
  avg((11 - ((id_01 IS NULL)::INT + (id_02 IS NULL)::INT + (id_03 IS NULL)::INT + (id_04 IS NULL)::INT + (id_05 IS NULL)::INT + (id_06 IS NULL)::INT + (id_07 IS NULL)::INT + (id_08 IS NULL)::INT + (id_09 IS NULL)::INT + (id_10 IS NULL)::INT + (id_11 IS NULL)::INT))::DOUBLE) AS id_numeric_present_count,
  avg(id_01) AS agg_id_01,
  avg(id_02) AS agg_id_02,
  avg(id_03) AS agg_id_03,
  avg(id_04) AS agg_id_04,
  avg(id_05) AS agg_id_05,
  avg(id_06) AS agg_id_06,
  avg(id_07) AS agg_id_07,
  avg(id_08) AS agg_id_08,
  avg(id_09) AS agg_id_09,
  avg(id_10) AS agg_id_10,
  avg(id_11) AS agg_id_11 FROM s WHERE TransactionID IN (SELECT TransactionID FROM k) GROUP BY TransactionID)
SELECT k.TransactionID,
  coalesce(a.session_count, 0)::BIGINT AS session_count,
  coalesce(a.devicetype_unique_count, 0)::BIGINT AS devicetype_unique_count,
  coalesce(a.devicetype_missing_rate, 1.0)::DOUBLE AS devicetype_missing_rate,
  coalesce(a.deviceinfo_unique_count, 0)::BIGINT AS deviceinfo_unique_count,
  coalesce(a.deviceinfo_missing_rate, 1.0)::DOUBLE AS deviceinfo_missing_rate,
  coalesce(a.id_numeric_missing_rate, 1.0)::DOUBLE AS id_numeric_missing_rate,
  coalesce(a.id_numeric_present_count, 0.0)::DOUBLE AS id_numeric_present_count,
  (CASE WHEN coalesce(a.session_count, 0) > 0 THEN 1 ELSE 0 END)::INTEGER AS has_identity_record,
  (1.0 - coalesce(a.id_numeric_missing_rate, 1.0))::DOUBLE AS identity_table_completeness,
  a.agg_id_01, a.agg_id_02, a.agg_id_03, a.agg_id_04, a.agg_id_05, a.agg_id_06, a.agg_id_07, a.agg_id_08, a.agg_id_09, a.agg_id_10, a.agg_id_11
FROM k LEFT JOIN a ON k.TransactionID = a.TransactionID
