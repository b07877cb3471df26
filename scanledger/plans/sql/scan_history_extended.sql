SELECT id, scan_uuid, scan_time_start, scan_time_finish, version, hostname, d AS duration_seconds,
  CAST(trunc(d / 60) AS BIGINT) AS duration_minutes, CAST(trunc(d / 3600) AS BIGINT) AS duration_hours
FROM (SELECT *, date_diff('second', scan_time_start, scan_time_finish) AS d FROM fs_scan_history)
