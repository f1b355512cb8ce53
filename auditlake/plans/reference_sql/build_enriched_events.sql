SELECT event_id, timestamp, user_id, username, action, resource, resource_sensitivity, status, source_ip,
       time_classification, received_at, email, department, job_title, privilege_level, systems_access,
       systems_access_list, last_login, days_inactive, is_active, hire_date, tenure_months, profile_missing
FROM enriched
