-- Per collection: built rows and whether it was published.
WITH hier AS (
SELECT CAST(c.job_role_category_id AS BIGINT) AS jobRoleCategoryId,
       c.job_role_category_name AS jobRoleCategoryName,
       c.job_role_category_desc AS jobRoleCategoryDesc,
       c.job_role_category_code AS jobRoleCategoryCode,
       strftime(c.from_date, '%Y-%m-%dT00:00:00Z') AS jrcFromDate,
       strftime(c.to_date, '%Y-%m-%dT00:00:00Z') AS jrcToDate,
       c.active_inactive_flag AS jrcActiveInactiveFlag,
       s.job_role_sub_category_name AS jobRoleSubCategoryName,
       s.job_role_sub_category_desc AS jobRoleSubCategoryDesc,
       CAST(s.job_role_sub_category_id AS BIGINT) AS jobRoleSubCategoryId,
       strftime(s.from_date, '%Y-%m-%dT00:00:00Z') AS jrscFromDate,
       strftime(s.to_date, '%Y-%m-%dT00:00:00Z') AS jrscToDate,
       s.active_inactive_flag AS jrscActiveInactiveFlag,
       CAST(p.job_role_path_id AS BIGINT) AS jobRolePathId,
       p.job_role_path_name AS jobRolePathName,
       p.job_role_path_desc AS jobRolePathDesc,
       strftime(p.from_date, '%Y-%m-%dT00:00:00Z') AS jrpFromDate,
       strftime(p.to_date, '%Y-%m-%dT00:00:00Z') AS jrpToDate,
       p.active_inactive_flag AS jrpActiveInactiveFlag,
       CAST(p.job_role_path_family_id AS BIGINT) AS jobRolePathFamilyId,
       p.job_role_path_family_name AS jobRolePathFamilyName
FROM role_subcategory s
LEFT JOIN role_category c ON c.job_role_category_id = s.job_role_category_id
LEFT JOIN role_path p ON p.job_role_sub_category_id = s.job_role_sub_category_id
),
tags AS (
    SELECT training_object_id,
           list({'tagTypeTagLineage': tag_type_tag_lineage} ORDER BY tag_type_tag_lineage ASC NULLS FIRST) AS taxonomies,
           max(update_date) AS tag_latest
    FROM training_taxonomy_tag
    WHERE training_object_id IS NOT NULL
    GROUP BY training_object_id
),
cat AS (
SELECT t.training_object_id AS trainingObjectId,
       t.training_type AS trainingType,
       t.active_inactive_flag AS activeInactiveFlag,
       t.event_number AS eventNumber,
       t.training_title AS trainingTitle,
       CAST(t.training_hours AS DOUBLE) AS trainingHours,
       CAST(t.training_price AS DOUBLE) AS trainingPrice,
       t.training_provider AS trainingProvider,
       t.firm_or_local AS firmOrLocal,
       t.delivery_method AS deliveryMethod,
       t.course_owner_firmwide_learning AS courseOwnerFirmwideLearning,
       t.course_owner_local_office AS courseOwnerLocalOffice,
       t.klp_framework AS klpFramework,
       t.course_priority AS coursePriority,
       t.course_level AS courseLevel,
       t.target_audience AS targetAudience,
       t.training_description1 AS trainingDescription1,
       t.training_description2 AS trainingDescription2,
       t.source_system AS sourceSystem,
       t.training_availability AS trainingAvailability,
       t.source_deeplink AS sourceDeeplink,
       t.marketing_description AS marketingDescription,
       strftime(t.creation_date, '%Y-%m-%dT%H:%M:%SZ') AS createDate,
       strftime(t.update_date, '%Y-%m-%dT%H:%M:%SZ') AS updateDate,
       t.is_latest_training_version AS isLatestTrainingVersion,
       t.register_and_launch_deeplink AS registerAndLaunchDeeplink,
       t.training_version_relationship AS trainingVersionRelationship,
       g.taxonomies AS trainingTaxonomies,
       strftime(max(greatest(t.update_date, g.tag_latest)) OVER (PARTITION BY t.training_object_id),
                '%Y-%m-%dT%H:%M:%SZ') AS lastUpdateDate
FROM training_ref t
LEFT JOIN tags g ON g.training_object_id = t.training_object_id
),
h AS (SELECT count(*) AS n FROM hier),
c AS (SELECT (SELECT count(*) FROM training_ref) AS nt, (SELECT count(*) FROM training_taxonomy_tag) AS ng,
             (SELECT count(*) FROM cat) AS n)
SELECT 'role_hierarchy' AS collection, CAST(n AS BIGINT) AS n_result_rows, n > 0 AS published,
       CASE WHEN n > 0 THEN NULL ELSE 'result' END AS skip_reason FROM h
UNION ALL
SELECT 'course_catalog', CAST(n AS BIGINT), nt > 0 AND ng > 0 AND n > 0,
       CASE WHEN nt = 0 THEN 'training_ref' WHEN ng = 0 THEN 'training_taxonomy_tag'
            WHEN n = 0 THEN 'result' END FROM c
