SELECT tp, fp, fn, tn, flagged, n,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM (SELECT count(*) FILTER (WHERE adjusted_risk_score >= 40 AND is_anomaly)::DOUBLE AS tp,
             count(*) FILTER (WHERE adjusted_risk_score >= 40 AND NOT is_anomaly)::DOUBLE AS fp,
             count(*) FILTER (WHERE adjusted_risk_score < 40 AND is_anomaly)::DOUBLE AS fn,
             count(*) FILTER (WHERE adjusted_risk_score < 40 AND NOT is_anomaly)::DOUBLE AS tn,
             count(*) FILTER (WHERE adjusted_risk_score >= 40) AS flagged, count(*) AS n FROM audit)
