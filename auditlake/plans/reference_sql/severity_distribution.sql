SELECT v.severity, count(s.event_id) AS n
FROM (VALUES ('CRITICAL'), ('HIGH'), ('MEDIUM'), ('LOW')) v(severity)
LEFT JOIN suppressed s ON s.adjusted_severity = v.severity GROUP BY v.severity
