WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
), li AS (SELECT i.* FROM fs_index i WHERE i.scan_uuid IN (SELECT scan_uuid FROM latest))
SELECT hostname, CAST(rk AS INTEGER) AS rank, name, size_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY hostname ORDER BY size_bytes DESC, name) AS rk
  FROM (SELECT DISTINCT hostname, name, size_bytes FROM li WHERE type = 'f')) WHERE rk <= 10
