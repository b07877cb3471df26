WITH hits AS (
  SELECT DISTINCT c.hostname, c.name, h.id, c.scan_uuid, c.checksum FROM fs_checksum c
  JOIN path_watchlist w ON c.name = w.name AND (w.hostname IS NULL OR w.hostname = c.hostname)
  JOIN fs_scan_history h ON h.scan_uuid = c.scan_uuid),
per AS (SELECT hostname, name, id, min(checksum) AS m FROM hits GROUP BY ALL),
prev AS (SELECT *, lag(m) OVER (PARTITION BY hostname, name ORDER BY id) AS pm FROM per)
SELECT h.hostname, h.name, h.id, h.scan_uuid, h.checksum, coalesce(p.pm IS NOT NULL AND p.pm <> h.checksum, false) AS changed
FROM hits h JOIN prev p USING (hostname, name, id)
