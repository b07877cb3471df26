WITH s AS (SELECT scan_uuid, count(*) AS entries, coalesce(sum(CASE WHEN type = 'f' THEN size_bytes END), 0) AS bytes FROM fs_index GROUP BY scan_uuid)
SELECT h.hostname, h.id, h.scan_uuid, h.scan_time_start, s.entries, s.bytes,
  s.entries - lag(s.entries) OVER (PARTITION BY h.hostname ORDER BY h.id) AS delta_entries,
  s.bytes - lag(s.bytes) OVER (PARTITION BY h.hostname ORDER BY h.id) AS delta_bytes
FROM fs_scan_history h JOIN s USING (scan_uuid)
