SELECT row_number() OVER (ORDER BY s.adjusted_risk_score DESC, s.event_id) AS rank, s.event_id,
       s.adjusted_risk_score, s.adjusted_severity, n.llm_severity, n.llm_confidence, n.llm_narrative,
       n.llm_recommended_actions, n.narrative_source
FROM suppressed s JOIN narrated n USING (event_id)
