SELECT event_id, dim5_privilege FROM scored
