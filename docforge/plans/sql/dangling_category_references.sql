-- Sub-category rows naming a category id that does not exist.
SELECT s.* FROM role_subcategory s
WHERE s.job_role_category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM role_category c WHERE c.job_role_category_id = s.job_role_category_id)
