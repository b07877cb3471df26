WITH u AS (SELECT scan_uuid FROM fs_index UNION SELECT scan_uuid FROM fs_checksum UNION SELECT scan_uuid FROM fs_scan_history),
i AS (SELECT scan_uuid, count(*) AS n, min(hostname) AS hn FROM fs_index GROUP BY scan_uuid),
c AS (SELECT scan_uuid, count(*) AS n, min(hostname) AS hn FROM fs_checksum GROUP BY scan_uuid),
h AS (SELECT scan_uuid, min(hostname) AS hn FROM fs_scan_history GROUP BY scan_uuid),
x AS (SELECT u.scan_uuid, coalesce(h.hn, least(i.hn, c.hn)) AS hostname, h.scan_uuid IS NOT NULL AS in_history,
  coalesce(i.n, 0) AS index_rows, coalesce(c.n, 0) AS checksum_rows
  FROM u LEFT JOIN i USING (scan_uuid) LEFT JOIN c USING (scan_uuid) LEFT JOIN h USING (scan_uuid))
SELECT *, CASE WHEN NOT in_history THEN 'unregistered' ELSE 'no_data' END AS problem FROM x WHERE NOT in_history OR index_rows = 0
