-- One document per path id, the one valid longest; documents without an id all stay.
SELECT * FROM (
-- Hierarchy documents: every sub-category row with its category and path rows, typed for a search index.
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
)
QUALIFY jobRolePathId IS NULL
     OR row_number() OVER (PARTITION BY jobRolePathId ORDER BY jrpToDate DESC NULLS LAST, jrscToDate DESC NULLS LAST, jrcToDate DESC NULLS LAST, jobRoleCategoryId DESC NULLS LAST, jobRoleCategoryName DESC NULLS LAST, jobRoleCategoryDesc DESC NULLS LAST, jobRoleCategoryCode DESC NULLS LAST, jrcFromDate DESC NULLS LAST, jrcToDate DESC NULLS LAST, jrcActiveInactiveFlag DESC NULLS LAST, jobRoleSubCategoryName DESC NULLS LAST, jobRoleSubCategoryDesc DESC NULLS LAST, jobRoleSubCategoryId DESC NULLS LAST, jrscFromDate DESC NULLS LAST, jrscToDate DESC NULLS LAST, jrscActiveInactiveFlag DESC NULLS LAST, jobRolePathId DESC NULLS LAST, jobRolePathName DESC NULLS LAST, jobRolePathDesc DESC NULLS LAST, jrpFromDate DESC NULLS LAST, jrpToDate DESC NULLS LAST, jrpActiveInactiveFlag DESC NULLS LAST, jobRolePathFamilyId DESC NULLS LAST, jobRolePathFamilyName DESC NULLS LAST) = 1
