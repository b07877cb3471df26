WITH latest AS (SELECT arg_max(scan_uuid, id) AS scan_uuid FROM fs_scan_history GROUP BY hostname),
files AS (SELECT DISTINCT hostname, scan_uuid, name, inode_number, size_bytes FROM fs_index SEMI JOIN latest USING (scan_uuid) WHERE type = 'f'),
placed AS (
  SELECT f.*, (SELECT arg_max(m.device_id, (length(m.mount_point), m.mount_id)) FROM scan_mounts m
               WHERE m.scan_uuid = f.scan_uuid AND (m.mount_point IN ('/', f.name) OR starts_with(f.name, m.mount_point || '/'))) AS device_id
  FROM files f
),
names AS (SELECT hostname, device_id, name, max(size_bytes) AS size FROM placed GROUP BY ALL),
inodes AS (SELECT hostname, device_id, inode_number, max(size_bytes) AS size FROM placed GROUP BY ALL),
a AS (SELECT hostname, device_id, count(*) AS files, sum(size)::BIGINT AS apparent_bytes FROM names GROUP BY ALL),
b AS (SELECT hostname, device_id, count(*) AS inodes, sum(size)::BIGINT AS real_bytes FROM inodes GROUP BY ALL)
SELECT a.hostname, a.device_id, files, apparent_bytes, inodes, real_bytes
FROM a JOIN b ON a.hostname = b.hostname AND a.device_id IS NOT DISTINCT FROM b.device_id
