SELECT event_id, timestamp, user_id, username, action, resource, resource_sensitivity, status, source_ip,
       time_classification, received_at FROM clean_events
