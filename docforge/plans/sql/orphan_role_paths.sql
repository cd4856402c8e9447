-- Path rows whose sub-category is NULL or missing.
SELECT p.* FROM role_path p
WHERE NOT EXISTS (SELECT 1 FROM role_subcategory s WHERE s.job_role_sub_category_id = p.job_role_sub_category_id)
