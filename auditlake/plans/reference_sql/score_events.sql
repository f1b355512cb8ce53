SELECT event_id, dim1_time, dim2_action_sensitivity, dim3_resource, dim4_stale, dim5_privilege, risk_score,
       severity, anomaly_signals FROM scored
