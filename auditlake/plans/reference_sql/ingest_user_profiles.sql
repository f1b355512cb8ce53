SELECT user_id, username, email, department, job_title, privilege_level, systems_access, systems_access_list,
       last_login, days_inactive, is_active, hire_date, tenure_months FROM profiles
