SELECT council_id, count(*) AS folder_files, count(*) FILTER (file_name LIKE '%.txt') AS folder_txt
FROM inbox_files
GROUP BY council_id
