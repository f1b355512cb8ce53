SELECT event_id, adjusted_risk_score, adjusted_severity FROM suppressed WHERE adjusted_risk_score >= 40
