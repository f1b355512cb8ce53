SELECT privilege_level AS cohort, feature, value, count(*) AS n FROM (
    UNPIVOT (SELECT privilege_level, time_classification, action, resource_sensitivity, resource, source_ip
             FROM enriched WHERE NOT profile_missing)
    ON time_classification, action, resource_sensitivity, resource, source_ip INTO NAME feature VALUE value)
GROUP BY ALL
UNION ALL
SELECT privilege_level, 'events', '*', count(*) FROM enriched WHERE NOT profile_missing GROUP BY ALL
