-- The whole path table.
SELECT * FROM role_path
