SELECT event_id, dim4_stale FROM scored
