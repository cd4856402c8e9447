-- Training ids without tag rows, with their number of rows.
SELECT training_object_id, CAST(count(*) AS BIGINT) AS n_versions FROM training_ref t
WHERE training_object_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM training_taxonomy_tag g WHERE g.training_object_id = t.training_object_id)
GROUP BY training_object_id
