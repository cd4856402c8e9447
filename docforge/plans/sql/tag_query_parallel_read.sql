-- Every tag row as the source query selects it.
SELECT training_object_id, tag_type_tag_lineage AS tag, update_date FROM training_taxonomy_tag
