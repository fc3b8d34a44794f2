WITH RECURSIVE u AS (
  SELECT domain, count(*)::BIGINT AS uses FROM (
    SELECT nullif(lower(regexp_replace(d, '^\s+|\s+$', '', 'g')), '') AS domain FROM (
      SELECT P_emaildomain AS d FROM txn_train UNION ALL SELECT R_emaildomain FROM txn_train
      UNION ALL SELECT P_emaildomain FROM txn_test UNION ALL SELECT R_emaildomain FROM txn_test))
  WHERE domain IS NOT NULL GROUP BY domain),
s AS (
  SELECT a.domain, b.domain AS target FROM u a JOIN u b ON b.uses >= 10 * a.uses AND levenshtein(a.domain, b.domain) <= 2
  QUALIFY row_number() OVER (PARTITION BY a.domain ORDER BY levenshtein(a.domain, b.domain), b.uses DESC, b.domain) = 1),
chain AS (
  SELECT domain, domain AS target FROM u
  UNION ALL
  SELECT c.domain, s.target FROM chain c JOIN s ON c.target = s.domain)
SELECT u.domain, u.uses, c.target AS corrected_domain
FROM u JOIN chain c ON u.domain = c.domain WHERE c.target NOT IN (SELECT domain FROM s)
