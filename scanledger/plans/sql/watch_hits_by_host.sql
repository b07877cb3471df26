WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
),
w AS (SELECT checksum, min(label) AS label FROM (SELECT lower(trim(checksum, ' 	

')) AS checksum, label FROM digest_watchlist WHERE regexp_full_match(lower(trim(checksum, ' 	

')), '[0-9a-f]{32}')) GROUP BY checksum),
r AS (SELECT c.hostname, c.scan_uuid, c.name, c.checksum, w.label, h.scan_time_start FROM fs_checksum c JOIN w USING (checksum)
      JOIN fs_scan_history h ON h.scan_uuid = c.scan_uuid)
SELECT r.hostname, r.checksum, min(label) AS label, count(DISTINCT r.scan_uuid) AS scans, count(DISTINCT name) AS paths,
  min(r.scan_time_start) AS first_seen, max(r.scan_time_start) AS last_seen,
  coalesce(bool_or(r.scan_uuid = l.scan_uuid), false) AS in_latest
FROM r LEFT JOIN latest l ON l.hostname = r.hostname GROUP BY r.hostname, r.checksum
