-- Hierarchy documents with 32-bit ids; ids that do not fit become NULL.
SELECT TRY_CAST(c.job_role_category_id AS INTEGER) AS jobRoleCategoryId,
       c.job_role_category_name AS jobRoleCategoryName,
       c.job_role_category_desc AS jobRoleCategoryDesc,
       c.job_role_category_code AS jobRoleCategoryCode,
       strftime(c.from_date, '%Y-%m-%dT00:00:00Z') AS jrcFromDate,
       strftime(c.to_date, '%Y-%m-%dT00:00:00Z') AS jrcToDate,
       c.active_inactive_flag AS jrcActiveInactiveFlag,
       s.job_role_sub_category_name AS jobRoleSubCategoryName,
       s.job_role_sub_category_desc AS jobRoleSubCategoryDesc,
       TRY_CAST(s.job_role_sub_category_id AS INTEGER) AS jobRoleSubCategoryId,
       strftime(s.from_date, '%Y-%m-%dT00:00:00Z') AS jrscFromDate,
       strftime(s.to_date, '%Y-%m-%dT00:00:00Z') AS jrscToDate,
       s.active_inactive_flag AS jrscActiveInactiveFlag,
       TRY_CAST(p.job_role_path_id AS INTEGER) AS jobRolePathId,
       p.job_role_path_name AS jobRolePathName,
       p.job_role_path_desc AS jobRolePathDesc,
       strftime(p.from_date, '%Y-%m-%dT00:00:00Z') AS jrpFromDate,
       strftime(p.to_date, '%Y-%m-%dT00:00:00Z') AS jrpToDate,
       p.active_inactive_flag AS jrpActiveInactiveFlag,
       TRY_CAST(p.job_role_path_family_id AS INTEGER) AS jobRolePathFamilyId,
       p.job_role_path_family_name AS jobRolePathFamilyName
FROM role_subcategory s
LEFT JOIN role_category c ON c.job_role_category_id = s.job_role_category_id
LEFT JOIN role_path p ON p.job_role_sub_category_id = s.job_role_sub_category_id
