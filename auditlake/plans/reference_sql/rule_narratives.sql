SELECT event_id, adjusted_severity AS llm_severity, llm_confidence, llm_narrative,
       array_to_string(recommended_actions, ' | ') AS llm_recommended_actions, 'fallback' AS narrative_source
FROM actions WHERE adjusted_risk_score >= 40
