SELECT event_id, NOT profile_missing AS ip_known FROM enriched
