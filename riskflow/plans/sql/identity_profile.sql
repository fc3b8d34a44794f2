WITH s AS (SELECT TransactionID, DeviceType, DeviceInfo, CASE WHEN isnan(id_01) THEN NULL ELSE id_01 END AS id_01, CASE WHEN isnan(id_02) THEN NULL ELSE id_02 END AS id_02, CASE WHEN isnan(id_03) THEN NULL ELSE id_03 END AS id_03, CASE WHEN isnan(id_04) THEN NULL ELSE id_04 END AS id_04, CASE WHEN isnan(id_05) THEN NULL ELSE id_05 END AS id_05, CASE WHEN isnan(id_06) THEN NULL ELSE id_06 END AS id_06, CASE WHEN isnan(id_07) THEN NULL ELSE id_07 END AS id_07, CASE WHEN isnan(id_08) THEN NULL ELSE id_08 END AS id_08, CASE WHEN isnan(id_09) THEN NULL ELSE id_09 END AS id_09, CASE WHEN isnan(id_10) THEN NULL ELSE id_10 END AS id_10, CASE WHEN isnan(id_11) THEN NULL ELSE id_11 END AS id_11 FROM identity_sessions)
SELECT TransactionID, count(*)::BIGINT AS identity_session_count,
  count(DISTINCT DeviceType)::BIGINT AS device_type_nunique,
  avg(CASE WHEN DeviceType IS NULL THEN 1 ELSE 0 END)::DOUBLE AS device_type_missing_rate,
  count(DISTINCT DeviceInfo)::BIGINT AS device_info_nunique,
  avg(CASE WHEN DeviceInfo IS NULL THEN 1 ELSE 0 END)::DOUBLE AS device_info_missing_rate,
  avg(id_01) AS id_01_mean, avg(CASE WHEN id_01 IS NULL THEN 1 ELSE 0 END)::DOUBLE AS id_01_missing_rate,
  avg(id_02) AS id_02_mean, avg(CASE WHEN id_02 IS NULL THEN 1 ELSE 0 END)::DOUBLE AS id_02_missing_rate,
  avg(id_03) AS id_03_mean, avg(CASE WHEN id_03 IS NULL THEN 1 ELSE 0 END)::DOUBLE AS id_03_missing_rate,
  avg(id_04) AS id_04_mean, avg(CASE WHEN id_04 IS NULL THEN 1 ELSE 0 END)::DOUBLE AS id_04_missing_rate,
  avg(id_05) AS id_05_mean, avg(CASE WHEN id_05 IS NULL THEN 1 ELSE 0 END)::DOUBLE AS id_05_missing_rate,
  avg(id_06) AS id_06_mean, avg(CASE WHEN id_06 IS NULL THEN 1 ELSE 0 END)::DOUBLE AS id_06_missing_rate,
  avg(id_07) AS id_07_mean, avg(CASE WHEN id_07 IS NULL THEN 1 ELSE 0 END)::DOUBLE AS id_07_missing_rate,
  avg(id_08) AS id_08_mean, avg(CASE WHEN id_08 IS NULL THEN 1 ELSE 0 END)::DOUBLE AS id_08_missing_rate,
  avg(id_09) AS id_09_mean, avg(CASE WHEN id_09 IS NULL THEN 1 ELSE 0 END)::DOUBLE AS id_09_missing_rate,
  avg(id_10) AS id_10_mean, avg(CASE WHEN id_10 IS NULL THEN 1 ELSE 0 END)::DOUBLE AS id_10_missing_rate,
  avg(id_11) AS id_11_mean, avg(CASE WHEN id_11 IS NULL THEN 1 ELSE 0 END)::DOUBLE AS id_11_missing_rate
FROM s GROUP BY TransactionID
