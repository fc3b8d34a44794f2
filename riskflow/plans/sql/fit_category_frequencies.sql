WITH n AS (SELECT count(*) AS total FROM txn_train)
SELECT 'country' AS column_name, country::VARCHAR AS value, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT total FROM n) AS share FROM txn_train GROUP BY country
UNION ALL
SELECT 'currency' AS column_name, currency::VARCHAR AS value, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT total FROM n) AS share FROM txn_train GROUP BY currency
UNION ALL
SELECT 'channel' AS column_name, channel::VARCHAR AS value, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT total FROM n) AS share FROM txn_train GROUP BY channel
UNION ALL
SELECT 'card_type' AS column_name, card_type::VARCHAR AS value, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT total FROM n) AS share FROM txn_train GROUP BY card_type
UNION ALL
SELECT 'card_bank' AS column_name, card_bank::VARCHAR AS value, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT total FROM n) AS share FROM txn_train GROUP BY card_bank
UNION ALL
SELECT 'P_emaildomain' AS column_name, P_emaildomain::VARCHAR AS value, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT total FROM n) AS share FROM txn_train GROUP BY P_emaildomain
UNION ALL
SELECT 'R_emaildomain' AS column_name, R_emaildomain::VARCHAR AS value, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT total FROM n) AS share FROM txn_train GROUP BY R_emaildomain
