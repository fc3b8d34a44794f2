SELECT 'txn_train' AS table_name, (SELECT count(*) FROM txn_train)::BIGINT AS row_count, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'txn_train')::INTEGER AS column_count
UNION ALL
SELECT 'txn_test' AS table_name, (SELECT count(*) FROM txn_test)::BIGINT AS row_count, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'txn_test')::INTEGER AS column_count
UNION ALL
SELECT 'identity_sessions' AS table_name, (SELECT count(*) FROM identity_sessions)::BIGINT AS row_count, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'identity_sessions')::INTEGER AS column_count
UNION ALL
SELECT 'score_payloads' AS table_name, (SELECT count(*) FROM score_payloads)::BIGINT AS row_count, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'score_payloads')::INTEGER AS column_count
UNION ALL
SELECT 'txn_csv_lines' AS table_name, (SELECT count(*) FROM txn_csv_lines)::BIGINT AS row_count, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'txn_csv_lines')::INTEGER AS column_count
