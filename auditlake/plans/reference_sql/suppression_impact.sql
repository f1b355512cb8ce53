SELECT metric, value FROM (
    SELECT count(*) FILTER (WHERE suppressed) AS suppressed,
           count(*) FILTER (WHERE risk_score >= 40) AS flagged_before,
           count(*) FILTER (WHERE adjusted_risk_score >= 40) AS flagged_after,
           count(*) FILTER (WHERE severity = 'CRITICAL') AS before_CRITICAL,
           count(*) FILTER (WHERE severity = 'HIGH') AS before_HIGH,
           count(*) FILTER (WHERE severity = 'MEDIUM') AS before_MEDIUM,
           count(*) FILTER (WHERE severity = 'LOW') AS before_LOW,
           count(*) FILTER (WHERE adjusted_severity = 'CRITICAL') AS after_CRITICAL,
           count(*) FILTER (WHERE adjusted_severity = 'HIGH') AS after_HIGH,
           count(*) FILTER (WHERE adjusted_severity = 'MEDIUM') AS after_MEDIUM,
           count(*) FILTER (WHERE adjusted_severity = 'LOW') AS after_LOW
    FROM suppressed) UNPIVOT (value FOR metric IN (COLUMNS(*)))
