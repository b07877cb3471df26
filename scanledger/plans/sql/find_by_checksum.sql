SELECT c.hostname, c.scan_uuid, c.name, c.checksum, min(w.label) AS label
FROM fs_checksum c JOIN (SELECT lower(trim(checksum, ' 	

')) AS checksum, label FROM digest_watchlist WHERE regexp_full_match(lower(trim(checksum, ' 	

')), '[0-9a-f]{32}')) w ON c.checksum = w.checksum GROUP BY ALL
