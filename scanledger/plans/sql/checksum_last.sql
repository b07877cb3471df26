SELECT hostname, scan_uuid, checksum_type, checksum, name FROM fs_checksum WHERE scan_uuid = (SELECT scan_uuid FROM fs_scan_history ORDER BY id DESC LIMIT 1)
