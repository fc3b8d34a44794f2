WITH t AS (SELECT P_emaildomain AS raw, isFraud,
  NULLIF(lower(regexp_replace(P_emaildomain, '^\s+|\s+$', '', 'g')), '') AS domain FROM txn_train)
SELECT domain, count(*)::BIGINT AS n, avg(isFraud::DOUBLE) AS fraud_rate, count(DISTINCT raw)::BIGINT AS raw_variants FROM t GROUP BY domain
