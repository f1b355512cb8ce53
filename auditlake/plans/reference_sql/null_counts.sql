SELECT 'access_log' AS table_name, column_name, null_count FROM (
    SELECT count(*) - count(COLUMNS(*)) FROM access_log) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'user_profiles', column_name, null_count FROM (
    SELECT count(*) - count(COLUMNS(*)) FROM user_profiles) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
