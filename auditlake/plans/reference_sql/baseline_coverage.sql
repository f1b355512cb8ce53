SELECT count(*) AS n_baselines, count(*) FILTER (WHERE event_count < 5) AS n_low_confidence,
       count(*) FILTER (WHERE event_count = 0) AS n_no_history,
       count(*) FILTER (WHERE event_count < 5 OR coalesce(privilege_level = 'admin', false)) AS n_uses_cohort
FROM (SELECT p.user_id, p.privilege_level, count(e.event_id) AS event_count
      FROM profiles p LEFT JOIN enriched e ON e.user_id = p.user_id AND NOT e.profile_missing GROUP BY ALL)
