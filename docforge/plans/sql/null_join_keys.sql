-- Per join-key column: rows and NULL keys.
SELECT 'role_category' AS source_table, 'job_role_category_id' AS key_column, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE job_role_category_id IS NULL) AS BIGINT) AS n_null FROM role_category
UNION ALL
SELECT 'role_subcategory' AS source_table, 'job_role_sub_category_id' AS key_column, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE job_role_sub_category_id IS NULL) AS BIGINT) AS n_null FROM role_subcategory
UNION ALL
SELECT 'role_subcategory' AS source_table, 'job_role_category_id' AS key_column, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE job_role_category_id IS NULL) AS BIGINT) AS n_null FROM role_subcategory
UNION ALL
SELECT 'role_path' AS source_table, 'job_role_path_id' AS key_column, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE job_role_path_id IS NULL) AS BIGINT) AS n_null FROM role_path
UNION ALL
SELECT 'role_path' AS source_table, 'job_role_sub_category_id' AS key_column, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE job_role_sub_category_id IS NULL) AS BIGINT) AS n_null FROM role_path
UNION ALL
SELECT 'training_ref' AS source_table, 'training_object_id' AS key_column, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE training_object_id IS NULL) AS BIGINT) AS n_null FROM training_ref
UNION ALL
SELECT 'training_taxonomy_tag' AS source_table, 'training_object_id' AS key_column, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE training_object_id IS NULL) AS BIGINT) AS n_null FROM training_taxonomy_tag
