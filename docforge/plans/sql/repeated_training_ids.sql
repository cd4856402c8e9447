-- Training ids with several rows: rows, distinct rows and rows flagged latest.
SELECT training_object_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT t) AS BIGINT) AS n_distinct_rows,
       CAST(count(*) FILTER (WHERE is_latest_training_version = 'Y') AS BIGINT) AS n_flagged_latest
FROM training_ref t WHERE training_object_id IS NOT NULL
GROUP BY training_object_id HAVING count(*) > 1
