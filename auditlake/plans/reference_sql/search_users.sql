SELECT user_id, username, department, job_title, privilege_level, days_inactive, is_active, max_risk_score,
       flagged_events, row_number() OVER (ORDER BY max_risk_score DESC NULLS LAST, user_id) AS rank
FROM (SELECT p.user_id, p.username, p.department, p.job_title, p.privilege_level, p.days_inactive, p.is_active,
             CAST(coalesce(max(s.adjusted_risk_score), 0) AS INTEGER) AS max_risk_score,
             count(s.event_id) FILTER (WHERE s.adjusted_risk_score >= 40) AS flagged_events
      FROM profiles p LEFT JOIN suppressed s ON s.user_id = p.user_id AND NOT s.profile_missing GROUP BY ALL)
