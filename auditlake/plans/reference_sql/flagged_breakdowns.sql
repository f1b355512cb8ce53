SELECT dimension, value, n, CAST(rk AS INTEGER) AS rank FROM (
    SELECT dimension, value, n, row_number() OVER (PARTITION BY dimension ORDER BY n DESC, value) AS rk FROM (
        SELECT dimension, value, count(*) AS n FROM (
            UNPIVOT (SELECT department, resource, time_classification FROM suppressed WHERE adjusted_risk_score >= 40)
            ON department, resource, time_classification INTO NAME dimension VALUE value)
        GROUP BY ALL))
WHERE dimension <> 'department' OR rk <= 10
