SELECT p.user_id, p.privilege_level AS cohort, coalesce(p.privilege_level = 'admin', false) AS is_admin,
       coalesce(c.event_count, 0) AS event_count, coalesce(c.event_count, 0) < 5 AS low_confidence,
       coalesce(c.event_count, 0) < 5 OR coalesce(p.privilege_level = 'admin', false) AS uses_cohort,
       p.tenure_months, coalesce(c.n_ips, 0) AS n_ips, coalesce(c.n_resources, 0) AS n_resources,
       coalesce(t.m, MAP {}) AS time_counts, coalesce(a.m, MAP {}) AS action_counts,
       coalesce(v.m, MAP {}) AS sensitivity_counts
FROM profiles p
LEFT JOIN (SELECT user_id, count(*) AS event_count, count(DISTINCT source_ip) AS n_ips,
                  count(DISTINCT resource) AS n_resources FROM enriched WHERE NOT profile_missing GROUP BY ALL) c
    USING (user_id)
LEFT JOIN (SELECT user_id, map(list(time_classification), list(n)) AS m FROM (
               SELECT user_id, time_classification, count(*) AS n FROM enriched WHERE NOT profile_missing GROUP BY ALL)
           GROUP BY user_id) t USING (user_id)
LEFT JOIN (SELECT user_id, map(list(action), list(n)) AS m FROM (
               SELECT user_id, action, count(*) AS n FROM enriched WHERE NOT profile_missing GROUP BY ALL)
           GROUP BY user_id) a USING (user_id)
LEFT JOIN (SELECT user_id, map(list(resource_sensitivity), list(n)) AS m FROM (
               SELECT user_id, resource_sensitivity, count(*) AS n FROM enriched WHERE NOT profile_missing GROUP BY ALL)
           GROUP BY user_id) v USING (user_id)
