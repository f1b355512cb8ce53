SELECT s.severity, count(a.event_id) AS n, count(a.event_id) FILTER (WHERE a.adjusted_risk_score >= 40) AS caught,
       CASE WHEN count(a.event_id) > 0 THEN (count(a.event_id) FILTER (WHERE a.adjusted_risk_score >= 40))::DOUBLE
            / count(a.event_id) END AS recall
FROM (VALUES ('CRITICAL'), ('HIGH'), ('MEDIUM')) s(severity) LEFT JOIN audit a ON a.derived_severity = s.severity
GROUP BY s.severity
