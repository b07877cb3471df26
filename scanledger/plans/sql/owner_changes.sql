WITH ranked AS (
  SELECT hostname, id, scan_uuid, row_number() OVER (PARTITION BY hostname ORDER BY id DESC) AS rk
  FROM fs_scan_history
),
pairs AS (
  SELECT c.hostname, coalesce(p.scan_uuid, c.scan_uuid) AS previous_scan_uuid, c.scan_uuid
  FROM ranked c LEFT JOIN ranked p ON p.hostname = c.hostname AND p.rk = 2
  WHERE c.rk = 1 AND p.scan_uuid IS NOT NULL
),
o AS (SELECT DISTINCT p.hostname, i.* EXCLUDE (hostname) FROM fs_index i JOIN pairs p ON i.scan_uuid = p.previous_scan_uuid),
n AS (SELECT DISTINCT p.hostname, i.* EXCLUDE (hostname) FROM fs_index i JOIN pairs p ON i.scan_uuid = p.scan_uuid),
o1 AS (SELECT * FROM o QUALIFY count(*) OVER (PARTITION BY hostname, name) = 1),
n1 AS (SELECT * FROM n QUALIFY count(*) OVER (PARTITION BY hostname, name) = 1)
SELECT o1.hostname, o1.name, o1.user_id AS old_user_id, n1.user_id AS new_user_id, o1.group_id AS old_group_id, n1.group_id AS new_group_id,
  o1.user_name AS old_user_name, n1.user_name AS new_user_name
FROM o1 JOIN n1 USING (hostname, name) WHERE o1.user_id IS DISTINCT FROM n1.user_id OR o1.group_id IS DISTINCT FROM n1.group_id
