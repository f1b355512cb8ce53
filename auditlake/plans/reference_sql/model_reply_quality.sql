SELECT c.model, count(*) AS n_calls, count(DISTINCT c.event_id) AS n_events,
       count(*) FILTER (WHERE p.parse_ok) AS n_usable,
       (count(*) FILTER (WHERE p.parse_ok))::DOUBLE / count(*) AS usable_rate,
       count(*) FILTER (WHERE c.latency_ms IS NULL) AS n_without_reply, avg(c.latency_ms) AS mean_latency_ms
FROM (SELECT event_id, requested_at, model, min(latency_ms) AS latency_ms FROM model_replies GROUP BY ALL) c
JOIN parsed_replies p USING (event_id, requested_at)
GROUP BY c.model
