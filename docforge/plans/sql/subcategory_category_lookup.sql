-- Sub-category rows with their category's attributes; NULLs when the category is missing.
SELECT s.*, c.job_role_category_id AS category_id, c.job_role_category_name AS category_name,
       c.job_role_category_desc AS category_desc, c.job_role_category_code AS category_code,
       c.from_date AS category_from_date, c.to_date AS category_to_date, c.active_inactive_flag AS category_flag
FROM role_subcategory s
LEFT JOIN role_category c ON c.job_role_category_id = s.job_role_category_id
