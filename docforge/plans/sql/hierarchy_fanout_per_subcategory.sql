-- Hierarchy documents per sub-category id, and those without a path.
WITH docs AS (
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
SELECT jobRoleSubCategoryId AS job_role_sub_category_id, CAST(count(*) AS BIGINT) AS n_documents,
       CAST(count(*) FILTER (WHERE jobRolePathId IS NULL) AS BIGINT) AS n_without_path
FROM docs GROUP BY jobRoleSubCategoryId
