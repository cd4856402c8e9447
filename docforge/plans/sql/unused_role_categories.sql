-- Category ids no sub-category references, with their versions.
SELECT job_role_category_id, CAST(count(*) AS BIGINT) AS n_versions FROM role_category c
WHERE NOT EXISTS (SELECT 1 FROM role_subcategory s WHERE s.job_role_category_id = c.job_role_category_id)
GROUP BY job_role_category_id
