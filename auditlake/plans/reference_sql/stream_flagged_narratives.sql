SELECT n.event_id, CAST(s.timestamp AS DATE) AS event_date, s.adjusted_risk_score, s.adjusted_severity,
       n.llm_severity, n.llm_confidence, n.llm_narrative, n.llm_recommended_actions, n.narrative_source
FROM narrated n JOIN suppressed s USING (event_id)
