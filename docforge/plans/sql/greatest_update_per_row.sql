-- Each training row with its tags' latest update and the later of the two.
WITH g AS (SELECT training_object_id, max(update_date) AS tag_latest FROM training_taxonomy_tag
           WHERE training_object_id IS NOT NULL GROUP BY training_object_id)
SELECT t.training_object_id, t.update_date, g.tag_latest AS tag_update_date,
       greatest(t.update_date, g.tag_latest) AS greatest_update
FROM training_ref t LEFT JOIN g ON g.training_object_id = t.training_object_id
