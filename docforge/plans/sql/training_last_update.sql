-- Each training row with the latest update over its id's rows and tags.
WITH g AS (SELECT training_object_id, max(update_date) AS tag_latest FROM training_taxonomy_tag
           WHERE training_object_id IS NOT NULL GROUP BY training_object_id)
SELECT t.training_object_id, t.update_date,
       max(greatest(t.update_date, g.tag_latest)) OVER (PARTITION BY t.training_object_id) AS last_update_date
FROM training_ref t LEFT JOIN g ON g.training_object_id = t.training_object_id
