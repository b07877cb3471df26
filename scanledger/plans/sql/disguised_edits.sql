WITH pairs AS (
  SELECT hostname, id, previous_scan_uuid, scan_uuid FROM (
    SELECT hostname, id, scan_uuid, lag(scan_uuid) OVER (PARTITION BY hostname ORDER BY id) AS previous_scan_uuid
    FROM fs_scan_history) WHERE previous_scan_uuid IS NOT NULL
),
oi AS (SELECT p.hostname, p.previous_scan_uuid, p.scan_uuid, i.name, bool_and(i.type = 'f') AS allf,
   count(DISTINCT (i.size_bytes, i.last_modification_time)) AS nd, min(i.size_bytes) AS s, min(i.last_modification_time) AS m
   FROM fs_index i JOIN pairs p ON i.scan_uuid = p.previous_scan_uuid GROUP BY ALL),
ni AS (SELECT p.hostname, p.previous_scan_uuid, p.scan_uuid, i.name, bool_and(i.type = 'f') AS allf,
   count(DISTINCT (i.size_bytes, i.last_modification_time)) AS nd, min(i.size_bytes) AS s, min(i.last_modification_time) AS m,
   count(*) FILTER (WHERE i.last_modification_time IS NULL) AS nulls
   FROM fs_index i JOIN pairs p ON i.scan_uuid = p.scan_uuid GROUP BY ALL),
oc AS (SELECT p.scan_uuid, p.previous_scan_uuid, c.name, min(checksum) AS ck, count(DISTINCT checksum) AS nc FROM fs_checksum c JOIN pairs p ON c.scan_uuid = p.previous_scan_uuid GROUP BY ALL),
nc AS (SELECT p.scan_uuid, p.previous_scan_uuid, c.name, min(checksum) AS ck, count(DISTINCT checksum) AS nc FROM fs_checksum c JOIN pairs p ON c.scan_uuid = p.scan_uuid GROUP BY ALL)
SELECT ni.hostname, ni.previous_scan_uuid, ni.scan_uuid, ni.name, ni.s AS size_bytes, ni.m AS last_modification_time, oc.ck AS old_checksum, nc.ck AS new_checksum
FROM ni JOIN oi USING (scan_uuid, previous_scan_uuid, name) JOIN oc USING (scan_uuid, previous_scan_uuid, name) JOIN nc USING (scan_uuid, previous_scan_uuid, name)
WHERE ni.allf AND oi.allf AND ni.nd = 1 AND oi.nd = 1 AND ni.nulls = 0 AND ni.s = oi.s AND ni.m = oi.m AND oc.nc = 1 AND nc.nc = 1 AND oc.ck <> nc.ck
