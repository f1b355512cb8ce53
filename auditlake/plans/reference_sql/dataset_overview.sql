SELECT count(*) AS n_events, (SELECT count(*) FROM profiles) AS n_profiles, min(timestamp) AS first_event,
       max(timestamp) AS last_event, CAST(floor(epoch(max(timestamp) - min(timestamp)) / 86400) AS INTEGER) AS span_days,
       count(DISTINCT user_id) AS distinct_users, count(DISTINCT resource) AS distinct_resources,
       CASE WHEN count(DISTINCT user_id) > 0 THEN round(count(*) / count(DISTINCT user_id), 1) END AS events_per_user,
       (SELECT count(*) FROM enriched WHERE profile_missing) AS unmatched_events
FROM clean_events
