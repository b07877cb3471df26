WITH i AS (SELECT scan_uuid, count(*) AS entries, count(*) FILTER (WHERE type = 'f') AS files, count(*) FILTER (WHERE type = 'd') AS dirs,
  count(*) FILTER (WHERE type = 'l') AS links, sum(size_bytes) FILTER (WHERE type = 'f') AS bytes FROM fs_index GROUP BY scan_uuid),
c AS (SELECT scan_uuid, count(*) AS checksums FROM fs_checksum GROUP BY scan_uuid)
SELECT h.id, h.scan_uuid, h.hostname, coalesce(entries, 0) AS entries, coalesce(files, 0) AS files, coalesce(dirs, 0) AS dirs,
  coalesce(links, 0) AS links, coalesce(bytes, 0) AS bytes, coalesce(checksums, 0) AS checksums,
  date_diff('second', scan_time_start, scan_time_finish) AS duration_seconds
FROM fs_scan_history h LEFT JOIN i USING (scan_uuid) LEFT JOIN c USING (scan_uuid)
