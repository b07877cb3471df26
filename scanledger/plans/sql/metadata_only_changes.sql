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
n1 AS (SELECT * FROM n QUALIFY count(*) OVER (PARTITION BY hostname, name) = 1),
cmp AS (SELECT o1.hostname, o1.name, o1.permissions_num AS old_permissions_num, n1.permissions_num AS new_permissions_num,
  o1.user_id AS old_user_id, n1.user_id AS new_user_id, o1.scan_uuid AS os, n1.scan_uuid AS ns,
  concat_ws(',', CASE WHEN o1.group_id IS DISTINCT FROM n1.group_id THEN 'group_id' END,
    CASE WHEN o1.permissions_num IS DISTINCT FROM n1.permissions_num THEN 'permissions_num' END,
    CASE WHEN o1.symlink_target IS DISTINCT FROM n1.symlink_target THEN 'symlink_target' END,
    CASE WHEN o1.type IS DISTINCT FROM n1.type THEN 'type' END,
    CASE WHEN o1.user_id IS DISTINCT FROM n1.user_id THEN 'user_id' END) AS changed
  FROM o1 JOIN n1 USING (hostname, name))
SELECT hostname, name, old_permissions_num, new_permissions_num, old_user_id, new_user_id, changed FROM cmp
WHERE changed <> ''
  AND coalesce((SELECT list_sort(list(DISTINCT checksum)) FROM fs_checksum c WHERE c.scan_uuid = cmp.os AND c.name = cmp.name), [])
    = coalesce((SELECT list_sort(list(DISTINCT checksum)) FROM fs_checksum c WHERE c.scan_uuid = cmp.ns AND c.name = cmp.name), [])
