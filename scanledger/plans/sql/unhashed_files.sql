SELECT hostname, scan_uuid, name, max(size_bytes) AS size_bytes FROM fs_index i WHERE type = 'f'
AND NOT EXISTS (SELECT 1 FROM fs_checksum c WHERE i.scan_uuid = c.scan_uuid AND i.name = c.name) GROUP BY ALL
