SELECT event_id, recommended_actions FROM actions
