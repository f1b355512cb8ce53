SELECT coalesce(a.anomaly_type, 'NONE') AS anomaly_type, count(*) AS n,
       count(*) FILTER (WHERE v.is_anomaly = a.is_anomaly) AS n_agree,
       (count(*) FILTER (WHERE v.is_anomaly = a.is_anomaly))::DOUBLE / count(*) AS agreement
FROM audit a JOIN verdicts v USING (event_id)
GROUP BY ALL
