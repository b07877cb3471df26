WITH top2 AS (SELECT scan_uuid, id FROM fs_scan_history ORDER BY id DESC LIMIT 2),
pair AS (SELECT arg_max(scan_uuid, id) AS cur, arg_min(scan_uuid, id) AS prev FROM top2),
g AS (SELECT name, checksum, count(*) AS n FROM fs_checksum WHERE scan_uuid IN (SELECT cur FROM pair UNION SELECT prev FROM pair) GROUP BY name, checksum)
SELECT DISTINCT name FROM g WHERE n = 1
