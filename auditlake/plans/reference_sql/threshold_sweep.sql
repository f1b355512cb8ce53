SELECT *, coalesce(threshold = (SELECT threshold FROM m WHERE precision >= 0.75 AND recall >= 0.70
                                 ORDER BY f1 DESC, threshold LIMIT 1), false) AS selected
FROM m ORDER BY threshold
