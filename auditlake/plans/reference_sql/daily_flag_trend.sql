SELECT d.event_date, s.sev AS adjusted_severity,
       count(x.event_id) AS n_flagged
FROM (SELECT DISTINCT CAST(timestamp AS DATE) AS event_date FROM suppressed) d
CROSS JOIN (VALUES ('LOW'), ('MEDIUM'), ('HIGH'), ('CRITICAL')) s(sev)
LEFT JOIN suppressed x ON CAST(x.timestamp AS DATE) = d.event_date AND x.adjusted_severity = s.sev
                       AND x.adjusted_risk_score >= 40
GROUP BY ALL
