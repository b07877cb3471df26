SELECT min(hostname) AS hostname, scan_uuid, inode_number, count(DISTINCT name) AS names_seen, max(hardlinks_count) AS max_links,
  count(DISTINCT name) = max(hardlinks_count) AS complete
FROM fs_index WHERE type = 'f' GROUP BY scan_uuid, inode_number HAVING count(DISTINCT name) >= 2
