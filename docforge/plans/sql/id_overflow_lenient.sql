-- Sub-category rows with 32-bit ids; ids that do not fit become NULL.
SELECT TRY_CAST(job_role_sub_category_id AS INTEGER) AS job_role_sub_category_id, job_role_sub_category_name,
       job_role_sub_category_desc, TRY_CAST(job_role_category_id AS INTEGER) AS job_role_category_id,
       from_date, to_date, active_inactive_flag
FROM role_subcategory
