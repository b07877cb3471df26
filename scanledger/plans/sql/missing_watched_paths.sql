WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
),
app AS (SELECT l.hostname, l.scan_uuid, w.entry_id, w.name, w.reason FROM latest l JOIN path_watchlist w ON w.hostname IS NULL OR w.hostname = l.hostname)
SELECT hostname, entry_id, name, reason FROM app a
WHERE NOT EXISTS (SELECT 1 FROM fs_index i WHERE i.scan_uuid = a.scan_uuid AND i.name = a.name)
