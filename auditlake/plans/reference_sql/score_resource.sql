SELECT event_id, dim3_resource FROM scored
