-- Tags that differ only by case, surrounding white space or Unicode form.
WITH texts AS (
    SELECT tag_type_tag_lineage AS tag, count(*) AS n,
           lower(regexp_replace(nfc_normalize(tag_type_tag_lineage), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS normalized_tag
    FROM training_taxonomy_tag WHERE tag_type_tag_lineage IS NOT NULL GROUP BY tag_type_tag_lineage
)
SELECT normalized_tag, CAST(count(*) AS BIGINT) AS n_variants, list(tag ORDER BY tag) AS variants,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM texts GROUP BY normalized_tag HAVING count(*) >= 2
