-- Per source view: rows and distinct rows.
SELECT 'role_category' AS source_table, CAST((SELECT count(*) FROM role_category) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM role_category)) AS BIGINT) AS n_distinct_rows
UNION ALL
SELECT 'role_subcategory' AS source_table, CAST((SELECT count(*) FROM role_subcategory) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM role_subcategory)) AS BIGINT) AS n_distinct_rows
UNION ALL
SELECT 'role_path' AS source_table, CAST((SELECT count(*) FROM role_path) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM role_path)) AS BIGINT) AS n_distinct_rows
UNION ALL
SELECT 'training_ref' AS source_table, CAST((SELECT count(*) FROM training_ref) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM training_ref)) AS BIGINT) AS n_distinct_rows
UNION ALL
SELECT 'training_taxonomy_tag' AS source_table, CAST((SELECT count(*) FROM training_taxonomy_tag) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM training_taxonomy_tag)) AS BIGINT) AS n_distinct_rows
