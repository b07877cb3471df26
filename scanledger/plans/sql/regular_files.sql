SELECT hostname, scan_uuid, name, size_bytes, inode_number FROM fs_index WHERE type = 'f'
