SELECT user_id, feature, value, count(*) AS n FROM (
    UNPIVOT (SELECT user_id, time_classification, action, resource_sensitivity, resource, source_ip
             FROM enriched WHERE NOT profile_missing)
    ON time_classification, action, resource_sensitivity, resource, source_ip INTO NAME feature VALUE value)
GROUP BY ALL
