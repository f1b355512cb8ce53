SELECT 'severity' AS dimension, adjusted_severity AS value, count(*) AS n FROM suppressed
WHERE adjusted_risk_score >= 40 GROUP BY ALL
UNION ALL
SELECT 'narrative_source', CASE WHEN r.parse_ok THEN 'model' ELSE 'fallback' END, count(*)
FROM suppressed s LEFT JOIN (SELECT * FROM parsed_replies QUALIFY row_number() OVER (PARTITION BY event_id
                                                                                     ORDER BY requested_at DESC) = 1) r
    USING (event_id)
WHERE s.adjusted_risk_score >= 40 GROUP BY ALL
