SELECT event_id, is_anomaly, anomaly_type, derived_severity FROM audit
