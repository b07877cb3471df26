SELECT id, scan_uuid, hostname,
  coalesce(lag(scan_uuid) OVER (ORDER BY id), scan_uuid) AS previous_scan_uuid,
  coalesce(lag(scan_uuid) OVER (PARTITION BY hostname ORDER BY id), scan_uuid) AS previous_scan_uuid_same_host
FROM fs_scan_history
