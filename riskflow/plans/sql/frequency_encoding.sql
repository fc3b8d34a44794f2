WITH n AS (SELECT count(*)::DOUBLE AS total FROM txn_train),
f_country AS (SELECT country AS v, count(*) / (SELECT total FROM n) AS share FROM txn_train GROUP BY country),
f_currency AS (SELECT currency AS v, count(*) / (SELECT total FROM n) AS share FROM txn_train GROUP BY currency),
f_channel AS (SELECT channel AS v, count(*) / (SELECT total FROM n) AS share FROM txn_train GROUP BY channel),
f_card_type AS (SELECT card_type AS v, count(*) / (SELECT total FROM n) AS share FROM txn_train GROUP BY card_type),
f_card_bank AS (SELECT card_bank AS v, count(*) / (SELECT total FROM n) AS share FROM txn_train GROUP BY card_bank),
f_P_emaildomain AS (SELECT P_emaildomain AS v, count(*) / (SELECT total FROM n) AS share FROM txn_train GROUP BY P_emaildomain),
f_R_emaildomain AS (SELECT R_emaildomain AS v, count(*) / (SELECT total FROM n) AS share FROM txn_train GROUP BY R_emaildomain)
SELECT u.TransactionID, coalesce(f_country.share, 0.0) AS country_freq, coalesce(f_currency.share, 0.0) AS currency_freq, coalesce(f_channel.share, 0.0) AS channel_freq, coalesce(f_card_type.share, 0.0) AS card_type_freq, coalesce(f_card_bank.share, 0.0) AS card_bank_freq, coalesce(f_P_emaildomain.share, 0.0) AS P_emaildomain_freq, coalesce(f_R_emaildomain.share, 0.0) AS R_emaildomain_freq
FROM txn_test u LEFT JOIN f_country ON u.country IS NOT DISTINCT FROM f_country.v LEFT JOIN f_currency ON u.currency IS NOT DISTINCT FROM f_currency.v LEFT JOIN f_channel ON u.channel IS NOT DISTINCT FROM f_channel.v LEFT JOIN f_card_type ON u.card_type IS NOT DISTINCT FROM f_card_type.v LEFT JOIN f_card_bank ON u.card_bank IS NOT DISTINCT FROM f_card_bank.v LEFT JOIN f_P_emaildomain ON u.P_emaildomain IS NOT DISTINCT FROM f_P_emaildomain.v LEFT JOIN f_R_emaildomain ON u.R_emaildomain IS NOT DISTINCT FROM f_R_emaildomain.v
