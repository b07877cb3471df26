SELECT hostname, scan_uuid, last_access_time, last_status_change_time, last_modification_time, depth_in_tree, basename, parent_directory, group_name, group_id, user_name, user_id, inode_number, symlink_target, hardlinks_count, permissions_num, name, size_bytes, type FROM fs_index WHERE scan_uuid IN (SELECT scan_uuid FROM fs_scan_history)
