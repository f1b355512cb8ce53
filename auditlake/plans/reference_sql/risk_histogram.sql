SELECT CAST(b.lo AS VARCHAR) || '-' || CAST(b.lo + 9 AS VARCHAR) AS bin, count(s.event_id) AS n
FROM (SELECT range * 10 AS lo FROM range(0, 9)) b
LEFT JOIN suppressed s ON s.adjusted_risk_score BETWEEN b.lo AND b.lo + 9 GROUP BY b.lo
