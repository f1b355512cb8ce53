SELECT 'all' AS dimension, 'anomalies' AS value, count(*) FILTER (WHERE is_anomaly) AS n,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_anomaly))::DOUBLE / count(*) END AS rate FROM audit
UNION ALL SELECT 'type', anomaly_type, count(*), NULL FROM audit WHERE is_anomaly GROUP BY anomaly_type
UNION ALL SELECT 'severity', derived_severity, count(*), NULL FROM audit WHERE is_anomaly GROUP BY derived_severity
