SELECT tp, fp, fn, tn, flagged, n,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
       (SELECT count(DISTINCT v.event_id) FROM verdicts v WHERE v.event_id NOT IN (SELECT event_id FROM suppressed))
       AS unmatched_labels
FROM (SELECT count(*) FILTER (WHERE s.adjusted_risk_score >= 40 AND v.is_anomaly) AS tp,
             count(*) FILTER (WHERE s.adjusted_risk_score >= 40 AND NOT v.is_anomaly) AS fp,
             count(*) FILTER (WHERE s.adjusted_risk_score < 40 AND v.is_anomaly) AS fn,
             count(*) FILTER (WHERE s.adjusted_risk_score < 40 AND NOT v.is_anomaly) AS tn,
             count(*) FILTER (WHERE s.adjusted_risk_score >= 40) AS flagged, count(*) AS n
      FROM suppressed s JOIN verdicts v USING (event_id))
