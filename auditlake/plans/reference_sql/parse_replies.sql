SELECT event_id, requested_at, parse_ok, severity, confidence, narrative, recommended_actions FROM parsed_replies
