SELECT split_part(split_part(suppression_reason, ' (', 1), ';', 1) AS rule, count(*) AS n_events
FROM suppressed WHERE suppressed GROUP BY ALL
