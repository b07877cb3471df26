WITH h AS (SELECT *, max(scan_time_start) OVER (PARTITION BY hostname ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM fs_scan_history)
SELECT id, scan_uuid, hostname, 'no_finish' AS issue FROM h WHERE scan_time_finish IS NULL
UNION ALL SELECT id, scan_uuid, hostname, 'finish_before_start' FROM h WHERE scan_time_finish < scan_time_start
UNION ALL SELECT id, scan_uuid, hostname, 'over_a_day' FROM h WHERE date_diff('second', scan_time_start, scan_time_finish) > 86400
UNION ALL SELECT id, scan_uuid, hostname, 'late_registration' FROM h WHERE mx > scan_time_start
