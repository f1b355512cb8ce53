SELECT g.is_anomaly, g.bin_start,
       (SELECT count(*) FROM audit a WHERE a.is_anomaly = g.is_anomaly AND a.adjusted_risk_score >= g.bin_start
            AND (a.adjusted_risk_score < g.bin_start + 4 OR (g.bin_start = 80 AND a.adjusted_risk_score <= 84))) AS n,
       (SELECT avg(adjusted_risk_score) FROM audit a WHERE a.is_anomaly = g.is_anomaly) AS mean_score
FROM (SELECT l.is_anomaly, b.bin_start FROM (VALUES (true), (false)) l(is_anomaly),
      (SELECT range::INTEGER AS bin_start FROM range(0, 81, 4)) b) g
