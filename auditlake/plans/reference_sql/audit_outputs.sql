-- Independent DuckDB statement of verdicts, threshold metrics, narratives and reply parsing.
-- Views expected in addition: analyst_labels, model_replies.
verdicts AS (
    SELECT event_id, is_anomaly FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY labeled_at DESC) AS rn FROM analyst_labels)
    WHERE rn = 1 AND is_anomaly IS NOT NULL
),
m AS (
    SELECT threshold, tp, fp, fn,
        CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,
        CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
    FROM (SELECT t.threshold,
                 count(a.event_id) FILTER (WHERE a.adjusted_risk_score >= t.threshold AND a.is_anomaly) AS tp,
                 count(a.event_id) FILTER (WHERE a.adjusted_risk_score >= t.threshold AND NOT a.is_anomaly) AS fp,
                 count(a.event_id) FILTER (WHERE a.adjusted_risk_score < t.threshold AND a.is_anomaly) AS fn
          FROM (SELECT range::INTEGER AS threshold FROM range(0, 101)) t LEFT JOIN audit a ON true
          GROUP BY t.threshold)
),
actions AS (
    SELECT *,
        list_slice(list_concat(CASE WHEN len(chosen) = 0
                                    THEN ['Review the access event with the user''s manager for business justification']
                                    ELSE chosen END,
                               ['Audit this user''s access in the surrounding 72 hours']), 1, 3) AS recommended_actions,
        CAST(least(99, 50 + adjusted_risk_score // 2) AS INTEGER) AS llm_confidence,
        username || ' (' || job_title || ' in ' || department || ', ' || privilege_level || ') performed ' || action
            || ' on ' || resource_sensitivity || '-sensitivity ' || resource || ' at '
            || strftime(timestamp, '%Y-%m-%d %H:%M:%S')
            || CASE WHEN epoch_us(timestamp) % 1000000 <> 0
                    THEN '.' || lpad(CAST(epoch_us(timestamp) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
            || '+00:00 (' || time_classification || '). This scored ' || CAST(adjusted_risk_score AS VARCHAR)
            || '/100 on: ' || CASE WHEN anomaly_signals = '' THEN 'no specific signals' ELSE anomaly_signals END
            || '. The combination is consistent with potential insider risk and warrants review.' AS llm_narrative
    FROM (SELECT *, list_filter([
              CASE WHEN contains(lower(anomaly_signals), 'export')
                        OR (contains(lower(anomaly_signals), 'off-hours') AND resource_sensitivity = 'high')
                   THEN 'Block/quarantine the export and review the data destination for exfiltration' END,
              CASE WHEN contains(lower(anomaly_signals), 'cross-department')
                        OR contains(lower(anomaly_signals), 'ungranted')
                   THEN 'Verify business justification for ' || department || ' access to ' || resource END,
              CASE WHEN contains(lower(anomaly_signals), 'elevated privilege')
                   THEN 'Review the account''s privileged-access grants and recent admin activity' END,
              CASE WHEN contains(lower(anomaly_signals), 'stale account')
                   THEN 'Confirm the account is still required; disable if the user has left or is dormant' END,
              CASE WHEN contains(lower(anomaly_signals), 'failed')
                   THEN 'Inspect surrounding events for repeated failures (credential probing)' END],
              lambda x: x IS NOT NULL) AS chosen
          FROM suppressed)
),
reply_json AS (
    SELECT event_id, requested_at,
        try_cast(CASE WHEN instr(reply, '{') > 0 AND instr(reply, '}') > 0
                           AND length(reply) - instr(reverse(reply), '}') + 1 >= instr(reply, '{')
                      THEN substring(reply, instr(reply, '{'),
                                     length(reply) - instr(reverse(reply), '}') + 2 - instr(reply, '{')) END
                 AS JSON) AS j
    FROM (SELECT DISTINCT event_id, requested_at, reply FROM model_replies)
),
reply_checks AS (
    SELECT *,
        coalesce(json_type(j) = 'OBJECT'
            AND json_type(j, '$.narrative') = 'VARCHAR' AND length(json_extract_string(j, '$.narrative')) > 0
            AND coalesce(json_type(j, '$.severity'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, '$.confidence'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AND (coalesce(json_type(j, '$.recommended_actions'), 'NULL') = 'NULL'
                 OR (json_type(j, '$.recommended_actions') = 'ARRAY'
                     AND coalesce(list_bool_and(list_transform(json_extract(j, '$.recommended_actions[*]'),
                                                               lambda x: json_type(x) = 'VARCHAR')), true))), false)
            AS parse_ok
    FROM reply_json
),
parsed_replies AS (
    SELECT event_id, requested_at, parse_ok,
        CASE WHEN parse_ok THEN json_extract_string(j, '$.severity') END AS severity,
        CASE WHEN parse_ok THEN try_cast(json_extract(j, '$.confidence') AS INTEGER) END AS confidence,
        CASE WHEN parse_ok THEN json_extract_string(j, '$.narrative') END AS narrative,
        CASE WHEN parse_ok AND json_type(j, '$.recommended_actions') = 'ARRAY'
             THEN list_transform(json_extract(j, '$.recommended_actions[*]'), lambda x: json_extract_string(x, '$'))
        END AS recommended_actions
    FROM reply_checks
),
narrated AS (
    SELECT a.event_id,
           CASE WHEN r.parse_ok THEN r.severity ELSE a.adjusted_severity END AS llm_severity,
           CASE WHEN r.parse_ok THEN r.confidence ELSE a.llm_confidence END AS llm_confidence,
           CASE WHEN r.parse_ok THEN r.narrative ELSE a.llm_narrative END AS llm_narrative,
           CASE WHEN r.parse_ok THEN array_to_string(r.recommended_actions, ' | ')
                ELSE array_to_string(a.recommended_actions, ' | ') END AS llm_recommended_actions,
           CASE WHEN r.parse_ok THEN 'model' ELSE 'fallback' END AS narrative_source
    FROM actions a LEFT JOIN (SELECT * FROM parsed_replies QUALIFY row_number() OVER (PARTITION BY event_id
                                                                                      ORDER BY requested_at DESC) = 1) r
        USING (event_id)
    WHERE a.adjusted_risk_score >= 40
)
