SELECT event_id, llm_severity, llm_confidence, llm_narrative, llm_recommended_actions, narrative_source FROM narrated
