-- Independent DuckDB statement of the audit chain, used to test the Spark jobs.
-- Views expected: access_log, user_profiles (raw tables); session TimeZone UTC.
parsed_log AS (
    SELECT *,
        CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?')
             THEN try_strptime(regexp_replace(replace(timestamp, 'T', ' '), '(Z|\+00:00)$', ''),
                               ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END AS ts
    FROM access_log
),
clean_events AS (
    SELECT event_id, ts AS timestamp, user_id, username, action, resource, resource_sensitivity, status,
           source_ip, time_classification, received_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, user_id NULLS FIRST,
               username NULLS FIRST, action NULLS FIRST, resource NULLS FIRST, resource_sensitivity NULLS FIRST,
               status NULLS FIRST, source_ip NULLS FIRST, time_classification NULLS FIRST, ts) AS rn
        FROM parsed_log WHERE ts IS NOT NULL)
    WHERE rn = 1
),
as_of AS (
    SELECT CAST(CAST(max(timestamp) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of FROM clean_events
),
distinct_profiles AS (SELECT DISTINCT * FROM user_profiles),
agreed_ids AS (SELECT user_id FROM distinct_profiles GROUP BY user_id HAVING count(*) = 1),
clean_profiles AS (
    SELECT p.user_id, p.username, p.email, p.department, p.job_title, p.privilege_level, p.systems_access,
        list_filter(list_transform(string_split(coalesce(p.systems_access, ''), '|'),
                                   lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: t <> '') AS systems_access_list,
        CASE WHEN regexp_full_match(p.last_login, '\d{4}-\d{2}-\d{2}') THEN try_strptime(p.last_login, '%Y-%m-%d') END
            AS last_login,
        p.days_inactive,
        NOT coalesce(lower(trim(p.is_active)) = 'false', false) AS is_active,
        CASE WHEN regexp_full_match(p.hire_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(p.hire_date, '%Y-%m-%d') END
            AS hire_date
    FROM distinct_profiles p JOIN agreed_ids USING (user_id)
),
profiles AS (
    SELECT c.*, round(floor(epoch(a.as_of - c.hire_date) / 86400) / 30.0, 1) AS tenure_months
    FROM clean_profiles c, as_of a
),
enriched AS (
    SELECT e.event_id, e.timestamp,
        coalesce(e.user_id, 'unknown') AS user_id, coalesce(e.username, 'unknown') AS username,
        coalesce(e.action, 'unknown') AS action, coalesce(e.resource, 'unknown') AS resource,
        coalesce(e.resource_sensitivity, 'unknown') AS resource_sensitivity, coalesce(e.status, 'unknown') AS status,
        coalesce(e.source_ip, 'unknown') AS source_ip,
        coalesce(e.time_classification, 'unknown') AS time_classification, e.received_at,
        coalesce(p.email, 'unknown') AS email, coalesce(p.department, 'unknown') AS department,
        coalesce(p.job_title, 'unknown') AS job_title, coalesce(p.privilege_level, 'unknown') AS privilege_level,
        coalesce(p.systems_access, 'unknown') AS systems_access,
        coalesce(p.systems_access_list, []::VARCHAR[]) AS systems_access_list,
        p.last_login, p.days_inactive,
        CASE WHEN p.user_id IS NULL THEN true ELSE p.is_active END AS is_active,
        p.hire_date, p.tenure_months,
        p.user_id IS NULL AS profile_missing
    FROM clean_events e LEFT JOIN profiles p ON e.user_id = p.user_id
),
tc_counts AS (
    SELECT user_id, time_classification, count(*) AS n FROM enriched WHERE NOT profile_missing
    GROUP BY ALL
),
habits AS (
    SELECT e.*, CASE WHEN e.profile_missing THEN 0 ELSE coalesce(t.n, 0) END AS tc_count
    FROM enriched e LEFT JOIN tc_counts t USING (user_id, time_classification)
),
dims AS (
    SELECT h.*,
        CAST(CASE WHEN tc_count >= 2 THEN base1 // 2 ELSE base1 END AS INTEGER) AS dim1_time,
        CAST(least(base2 + CASE WHEN status = 'failure' THEN 5 ELSE 0 END, 25) AS INTEGER) AS dim2_action_sensitivity,
        CAST(least(25, greatest(
            CASE WHEN owners IS NOT NULL AND NOT list_contains(owners, department) THEN
                CASE resource_sensitivity WHEN 'low' THEN 8 WHEN 'medium' THEN 15 WHEN 'high' THEN 25
                     WHEN 'restricted' THEN 25 ELSE 0 END ELSE 0 END,
            CASE WHEN resource IN ('PROD_DB', 'SIEM') AND NOT list_contains(systems_access_list, resource) THEN
                CASE resource_sensitivity WHEN 'low' THEN 6 WHEN 'medium' THEN 12 WHEN 'high' THEN 25
                     WHEN 'restricted' THEN 25 ELSE 0 END ELSE 0 END)) AS INTEGER) AS dim3_resource,
        CAST(CASE WHEN is_active = false THEN 15 WHEN coalesce(days_inactive, 0) > 90 THEN 12
                  WHEN coalesce(days_inactive, 0) > 30 THEN 8 WHEN coalesce(days_inactive, 0) > 7 THEN 4 ELSE 0 END
             AS INTEGER) AS dim4_stale,
        CAST(CASE WHEN privilege_level IN ('admin', 'power-user') THEN
                CASE time_classification WHEN 'night' THEN 15 WHEN 'weekend' THEN 8 WHEN 'unusual_hours' THEN 8
                     ELSE 0 END ELSE 0 END AS INTEGER) AS dim5_privilege
    FROM (
        SELECT *,
            CASE time_classification WHEN 'night' THEN 20 WHEN 'weekend' THEN 12 WHEN 'unusual_hours' THEN 8
                 ELSE 0 END AS base1,
            CASE CASE action WHEN 'export_data' THEN 'export' WHEN 'admin_operation' THEN 'admin' ELSE 'read' END
                WHEN 'read' THEN CASE resource_sensitivity WHEN 'low' THEN 0 WHEN 'medium' THEN 2 WHEN 'high' THEN 8
                                      WHEN 'restricted' THEN 15 ELSE 0 END
                WHEN 'admin' THEN CASE resource_sensitivity WHEN 'low' THEN 3 WHEN 'medium' THEN 8
                                       WHEN 'high' THEN 18 WHEN 'restricted' THEN 23 ELSE 0 END
                ELSE CASE resource_sensitivity WHEN 'low' THEN 5 WHEN 'medium' THEN 10 WHEN 'high' THEN 20
                          WHEN 'restricted' THEN 25 ELSE 0 END END AS base2,
            CASE resource WHEN 'HRIS' THEN ['HR'] WHEN 'GL_System' THEN ['Finance']
                WHEN 'Customer_Vault' THEN ['Sales', 'Support', 'Marketing']
                WHEN 'Admin_Console' THEN ['IT', 'Security'] WHEN 'SIEM' THEN ['IT', 'Security']
                WHEN 'Data_Lake' THEN ['Engineering', 'IT'] WHEN 'Email_Archive' THEN ['Legal', 'Compliance']
                END AS owners
        FROM habits) h
),
scored AS (
    SELECT *,
        CASE WHEN risk_score >= 60 THEN 'CRITICAL' WHEN risk_score >= 50 THEN 'HIGH'
             WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
        concat_ws('; ',
            CASE WHEN dim1_time > 0 THEN 'Off-hours access (' || time_classification || ')' END,
            CASE WHEN dim2_action_sensitivity > 0 THEN action || ' on ' || resource_sensitivity || '-sensitivity '
                 || resource || CASE WHEN status = 'failure' THEN ' failed' ELSE '' END END,
            CASE WHEN dim3_resource > 0 THEN 'Cross-department / ungranted access to ' || resource || ' by '
                 || department END,
            CASE WHEN dim4_stale > 0 THEN 'Stale account (days_inactive=' || coalesce(CAST(days_inactive AS VARCHAR),
                 'unknown') || ')' END,
            CASE WHEN dim5_privilege > 0 THEN 'Elevated privilege (' || privilege_level || ') at '
                 || time_classification END) AS anomaly_signals
    FROM (SELECT *, CAST(least(100, dim1_time + dim2_action_sensitivity + dim3_resource + dim4_stale
                                    + dim5_privilege) AS INTEGER) AS risk_score FROM dims)
),
rules AS (
    SELECT *,
        privilege_level = 'admin' AND time_classification = 'night' AND dim1_time > 0 AS r2,
        coalesce(round(tenure_months, 1), 99.0) < 3 AND dim3_resource > 0 AS r3,
        status = 'failure' AND resource_sensitivity IN ('low', 'medium') AND least(base2, 25) < dim2_action_sensitivity
            AS r5
    FROM scored
),
adjusted AS (
    SELECT *, CASE WHEN adjusted_risk_score >= 60 THEN 'CRITICAL' WHEN adjusted_risk_score >= 50 THEN 'HIGH'
                   WHEN adjusted_risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS band0
    FROM (SELECT *, CAST(least(100, CASE WHEN r2 THEN 0 ELSE dim1_time END
                                    + CASE WHEN r5 THEN least(base2, 25) ELSE dim2_action_sensitivity END
                                    + CASE WHEN r3 THEN 0 ELSE dim3_resource END + dim4_stale + dim5_privilege)
                         AS INTEGER) AS adjusted_risk_score FROM rules)
),
suppressed AS (
    SELECT *,
        r2 OR r3 OR r5 OR r1 AS suppressed,
        concat_ws('; ',
            CASE WHEN r2 THEN 'Admin works nights (Dim1 time suppressed)' END,
            CASE WHEN r3 THEN 'New hire <3mo (Dim3 resource suppressed)' END,
            CASE WHEN r5 THEN 'Failed access on non-sensitive resource (Dim2 failed-bonus suppressed)' END,
            CASE WHEN r1 THEN 'Month-end Finance close (severity downgraded)' END,
            CASE WHEN r4 THEN 'Inactive account — escalated to CRITICAL' END) AS suppression_reason,
        CASE WHEN r4 THEN 'CRITICAL'
             WHEN r1 THEN CASE band0 WHEN 'CRITICAL' THEN 'HIGH' WHEN 'HIGH' THEN 'MEDIUM' ELSE 'LOW' END
             ELSE band0 END AS adjusted_severity
    FROM (SELECT *,
              department IN ('Finance', 'Accounting') AND day(timestamp) >= 28 AND band0 <> 'LOW' AS r1,
              is_active = false AS r4
          FROM adjusted)
),
labelled AS (
    SELECT *,
        CASE WHEN action = 'export_data' AND resource_sensitivity IN ('high', 'medium')
                  AND time_classification = 'night' THEN 'OFFHOURS_SENSITIVE_EXPORT|CRITICAL'
             WHEN action = 'export_data' AND resource_sensitivity IN ('high', 'medium')
                  AND time_classification IN ('weekend', 'unusual_hours') THEN 'OFFHOURS_SENSITIVE_EXPORT|HIGH'
             WHEN owners IS NOT NULL AND NOT list_contains(owners, department) AND resource_sensitivity = 'high'
                  THEN 'CROSS_DEPARTMENT_SENSITIVE|HIGH'
             WHEN privilege_level IN ('admin', 'power-user') AND action = 'admin_operation'
                  AND time_classification = 'night' AND resource_sensitivity IN ('high', 'medium')
                  THEN 'PRIVILEGED_NIGHT_ADMIN_OP|HIGH'
             WHEN coalesce(days_inactive, 0) > 45 AND resource_sensitivity = 'high'
                  AND (time_classification IN ('night', 'weekend', 'unusual_hours') OR action = 'export_data')
                  THEN 'STALE_ACCOUNT_SENSITIVE|MEDIUM'
             WHEN status = 'failure' AND resource_sensitivity = 'high' THEN 'FAILED_SENSITIVE_ACCESS|MEDIUM'
        END AS label_code
    FROM suppressed
),
final AS (
    SELECT *, label_code IS NOT NULL AS is_anomaly, split_part(label_code, '|', 1) AS anomaly_type_raw,
           coalesce(split_part(label_code, '|', 2), 'NONE') AS derived_severity_raw
    FROM labelled
),
audit AS (
    SELECT * EXCLUDE (anomaly_type_raw, derived_severity_raw, label_code),
        CASE WHEN is_anomaly THEN anomaly_type_raw END AS anomaly_type,
        CASE WHEN is_anomaly THEN derived_severity_raw ELSE 'NONE' END AS derived_severity
    FROM final
)
