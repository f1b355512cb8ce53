SELECT action, count(*) FILTER (WHERE resource_sensitivity = 'low') AS low,
       count(*) FILTER (WHERE resource_sensitivity = 'medium') AS medium,
       count(*) FILTER (WHERE resource_sensitivity = 'high') AS high
FROM enriched GROUP BY action
