SELECT checksum, count(DISTINCT hostname) AS hosts, count(DISTINCT scan_uuid) AS scans, count(DISTINCT name) AS paths, count(*) AS rows FROM fs_checksum GROUP BY checksum
