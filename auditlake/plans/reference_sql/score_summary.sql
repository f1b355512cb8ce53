SELECT count(risk_score) AS n, min(risk_score) AS min,
       CAST(trunc(quantile_cont(risk_score, 0.25)) AS INTEGER) AS q25,
       CAST(trunc(quantile_cont(risk_score, 0.5)) AS INTEGER) AS q50,
       CAST(trunc(quantile_cont(risk_score, 0.75)) AS INTEGER) AS q75, max(risk_score) AS max,
       count(*) FILTER (WHERE severity = 'CRITICAL') AS n_critical, count(*) FILTER (WHERE severity = 'HIGH') AS n_high,
       count(*) FILTER (WHERE severity = 'MEDIUM') AS n_medium, count(*) FILTER (WHERE severity = 'LOW') AS n_low,
       count(*) FILTER (WHERE risk_score >= 40) AS n_flagged
FROM scored
