SELECT event_id, row_number() OVER (ORDER BY timestamp, event_id) - 1 AS event_idx FROM clean_events
