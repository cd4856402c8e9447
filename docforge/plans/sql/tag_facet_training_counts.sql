-- Per normalised tag facet: existing training objects carrying it, tag rows and distinct spellings.
WITH g AS (
    SELECT training_object_id AS id, tag_type_tag_lineage AS tag
    FROM training_taxonomy_tag
    WHERE tag_type_tag_lineage IS NOT NULL
      AND training_object_id IN (SELECT training_object_id FROM training_ref WHERE training_object_id IS NOT NULL)
), texts AS (
    SELECT DISTINCT tag,
           lower(regexp_replace(nfc_normalize(tag), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS normalized_tag
    FROM g
)
SELECT normalized_tag, CAST(count(DISTINCT id) AS BIGINT) AS n_trainings, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT g.tag) AS BIGINT) AS n_variants
FROM g JOIN texts USING (tag)
GROUP BY normalized_tag
