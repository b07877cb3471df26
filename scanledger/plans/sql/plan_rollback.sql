WITH scans AS (
  SELECT hostname, scan_uuid, row_number() OVER (PARTITION BY hostname ORDER BY id DESC) AS age
  FROM (SELECT DISTINCT hostname, id, scan_uuid FROM fs_scan_history) WHERE scan_uuid IN (SELECT scan_uuid FROM fs_index)),
digests AS (SELECT scan_uuid, name, max(checksum) AS checksum FROM fs_checksum GROUP BY ALL),
entries AS (
  SELECT s.hostname, s.age, i.name, max(type) AS type, max(permissions_num) AS permissions_num, max(user_id) AS user_id,
         max(group_id) AS group_id, max(symlink_target) AS symlink_target, any_value(d.checksum) AS checksum
  FROM fs_index i JOIN scans s USING (scan_uuid) LEFT JOIN digests d ON d.scan_uuid = i.scan_uuid AND d.name = i.name
  WHERE s.age <= 2 AND s.hostname IN (SELECT hostname FROM scans WHERE age = 2) GROUP BY ALL),
compared AS (
  SELECT coalesce(b.hostname, n.hostname) AS hostname, coalesce(b.name, n.name) AS name,
    CASE WHEN b.name IS NULL THEN 'delete' WHEN n.name IS NULL THEN 'create'
      WHEN b.type IS DISTINCT FROM n.type OR b.symlink_target IS DISTINCT FROM n.symlink_target
        OR b.checksum <> n.checksum THEN 'replace'
      WHEN b.permissions_num IS DISTINCT FROM n.permissions_num OR b.user_id IS DISTINCT FROM n.user_id
        OR b.group_id IS DISTINCT FROM n.group_id THEN 'adjust'
      WHEN b.type = 'f' AND (b.checksum IS NULL OR n.checksum IS NULL) THEN 'check' END AS action,
    b.type, b.permissions_num, b.user_id, b.group_id, b.symlink_target, b.checksum
  FROM (SELECT * FROM entries WHERE age = 2) b
  FULL JOIN (SELECT * FROM entries WHERE age = 1) n ON b.hostname = n.hostname AND b.name = n.name)
SELECT hostname, name, action,
  (CASE WHEN action = 'delete' THEN -1 ELSE 1 END) * len(list_filter(string_split(name, '/'), lambda x: x <> ''))
    + (CASE WHEN action = 'delete' THEN 0 ELSE 1 END) AS step,
  type, permissions_num, user_id, group_id, symlink_target, checksum
FROM compared WHERE action IS NOT NULL
