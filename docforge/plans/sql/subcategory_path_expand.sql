-- Sub-category rows fanned out to their paths; childless ones kept once.
SELECT s.*, p.job_role_path_id AS path_id, p.job_role_path_name AS path_name, p.job_role_path_desc AS path_desc,
       p.from_date AS path_from_date, p.to_date AS path_to_date, p.active_inactive_flag AS path_flag,
       p.job_role_path_family_id AS path_family_id, p.job_role_path_family_name AS path_family_name
FROM role_subcategory s
LEFT JOIN role_path p ON p.job_role_sub_category_id = s.job_role_sub_category_id
