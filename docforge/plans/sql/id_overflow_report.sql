-- Id values that a strict 32-bit cast would reject.
SELECT 'role_category' AS source_table, 'job_role_category_id' AS source_column, job_role_category_id AS id_value, CAST(count(*) AS BIGINT) AS n_rows FROM role_category WHERE job_role_category_id < -2147483648 OR job_role_category_id > 2147483647 GROUP BY job_role_category_id
UNION ALL
SELECT 'role_subcategory' AS source_table, 'job_role_sub_category_id' AS source_column, job_role_sub_category_id AS id_value, CAST(count(*) AS BIGINT) AS n_rows FROM role_subcategory WHERE job_role_sub_category_id < -2147483648 OR job_role_sub_category_id > 2147483647 GROUP BY job_role_sub_category_id
UNION ALL
SELECT 'role_subcategory' AS source_table, 'job_role_category_id' AS source_column, job_role_category_id AS id_value, CAST(count(*) AS BIGINT) AS n_rows FROM role_subcategory WHERE job_role_category_id < -2147483648 OR job_role_category_id > 2147483647 GROUP BY job_role_category_id
UNION ALL
SELECT 'role_path' AS source_table, 'job_role_path_id' AS source_column, job_role_path_id AS id_value, CAST(count(*) AS BIGINT) AS n_rows FROM role_path WHERE job_role_path_id < -2147483648 OR job_role_path_id > 2147483647 GROUP BY job_role_path_id
UNION ALL
SELECT 'role_path' AS source_table, 'job_role_sub_category_id' AS source_column, job_role_sub_category_id AS id_value, CAST(count(*) AS BIGINT) AS n_rows FROM role_path WHERE job_role_sub_category_id < -2147483648 OR job_role_sub_category_id > 2147483647 GROUP BY job_role_sub_category_id
UNION ALL
SELECT 'role_path' AS source_table, 'job_role_path_family_id' AS source_column, job_role_path_family_id AS id_value, CAST(count(*) AS BIGINT) AS n_rows FROM role_path WHERE job_role_path_family_id < -2147483648 OR job_role_path_family_id > 2147483647 GROUP BY job_role_path_family_id
