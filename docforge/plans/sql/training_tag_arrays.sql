-- Per tagged training id: sorted tag array, its length and the latest tag update.
SELECT training_object_id,
       list({'tagTypeTagLineage': tag_type_tag_lineage} ORDER BY tag_type_tag_lineage ASC NULLS FIRST) AS tags,
       CAST(count(*) AS BIGINT) AS n_tags,
       max(update_date) AS latest_update
FROM training_taxonomy_tag
WHERE training_object_id IS NOT NULL
GROUP BY training_object_id
