SELECT DISTINCT c.hostname, c.scan_uuid, c.name, c.checksum FROM fs_checksum c
JOIN path_watchlist w ON c.name = w.name AND (w.hostname IS NULL OR w.hostname = c.hostname)
