SELECT event_id, dim2_action_sensitivity FROM scored
