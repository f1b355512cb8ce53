SELECT s.event_id AS incident_id, s.timestamp, s.username, s.department, s.job_title, s.privilege_level, s.action,
       s.resource, s.resource_sensitivity, s.time_classification, s.status, s.adjusted_risk_score,
       s.adjusted_severity, s.anomaly_signals, n.llm_severity, n.narrative_source, s.source_ip, s.dim1_time,
       s.dim2_action_sensitivity, s.dim3_resource, s.dim4_stale, s.dim5_privilege, s.suppressed,
       s.suppression_reason, n.llm_confidence, n.llm_narrative, n.llm_recommended_actions, s.systems_access_list,
       s.tenure_months, s.days_inactive, s.is_active
FROM suppressed s JOIN narrated n USING (event_id)
ORDER BY s.adjusted_risk_score DESC, s.event_id LIMIT 1
