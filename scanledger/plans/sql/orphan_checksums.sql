SELECT DISTINCT hostname, scan_uuid, name, checksum FROM fs_checksum c
WHERE NOT EXISTS (SELECT 1 FROM fs_index i WHERE i.scan_uuid = c.scan_uuid AND i.name = c.name)
