SELECT r.reason, count(s.event_id) AS n_events
FROM (VALUES ('Admin works nights (Dim1 time suppressed)'), ('New hire <3mo (Dim3 resource suppressed)'),
             ('Failed access on non-sensitive resource (Dim2 failed-bonus suppressed)'),
             ('Month-end Finance close (severity downgraded)'), ('Inactive account — escalated to CRITICAL')) r(reason)
LEFT JOIN suppressed s ON list_contains(string_split(s.suppression_reason, '; '), r.reason)
GROUP BY r.reason
