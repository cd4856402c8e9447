-- Tag ids matching no training id, with their tag row counts.
SELECT training_object_id, CAST(count(*) AS BIGINT) AS n_rows FROM training_taxonomy_tag g
WHERE NOT EXISTS (SELECT 1 FROM training_ref t WHERE t.training_object_id = g.training_object_id)
GROUP BY training_object_id
