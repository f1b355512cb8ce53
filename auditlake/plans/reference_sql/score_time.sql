SELECT event_id, dim1_time FROM scored
