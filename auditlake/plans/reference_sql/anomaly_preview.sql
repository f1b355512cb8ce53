SELECT event_id, timestamp, username, department, action, resource, resource_sensitivity, time_classification,
       anomaly_type, derived_severity
FROM audit WHERE is_anomaly ORDER BY timestamp, event_id LIMIT 8
