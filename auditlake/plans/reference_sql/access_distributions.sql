SELECT feature, value, count(*) AS n FROM (
    UNPIVOT (SELECT e.time_classification, e.resource_sensitivity, e.action, p.department
             FROM clean_events e LEFT JOIN profiles p ON e.user_id = p.user_id)
    ON time_classification, resource_sensitivity, action, department INTO NAME feature VALUE value)
WHERE value IS NOT NULL GROUP BY ALL
