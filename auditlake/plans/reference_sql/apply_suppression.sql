SELECT event_id, suppressed, suppression_reason, adjusted_risk_score, adjusted_severity FROM suppressed
