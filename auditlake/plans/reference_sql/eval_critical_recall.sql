SELECT critical_anomalies, caught, CASE WHEN critical_anomalies > 0 THEN caught::DOUBLE / critical_anomalies END
       AS recall
FROM (SELECT count(*) FILTER (WHERE derived_severity = 'CRITICAL') AS critical_anomalies,
             count(*) FILTER (WHERE derived_severity = 'CRITICAL' AND adjusted_risk_score >= 40) AS caught FROM audit)
