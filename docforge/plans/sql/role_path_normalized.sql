-- Path rows with 64-bit ids and dates as document time text.
SELECT CAST(job_role_path_id AS BIGINT) AS job_role_path_id, job_role_path_name, job_role_path_desc,
       CAST(job_role_sub_category_id AS BIGINT) AS job_role_sub_category_id,
       strftime(from_date, '%Y-%m-%dT00:00:00Z') AS from_date, strftime(to_date, '%Y-%m-%dT00:00:00Z') AS to_date,
       active_inactive_flag, CAST(job_role_path_family_id AS BIGINT) AS job_role_path_family_id,
       job_role_path_family_name
FROM role_path
