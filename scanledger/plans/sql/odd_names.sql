WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
), li AS (SELECT i.* FROM fs_index i WHERE i.scan_uuid IN (SELECT scan_uuid FROM latest)),
n AS (SELECT DISTINCT hostname, scan_uuid, name FROM li),
b AS (SELECT *, regexp_extract(name, '[^/]*$') AS base, count(*) OVER (PARTITION BY scan_uuid, lower(name)) AS nc FROM n)
SELECT hostname, name, 'control' AS issue FROM b WHERE regexp_matches(name, '[\x00-\x1f]')
UNION SELECT hostname, name, 'edge_space' FROM b WHERE base LIKE ' %' OR base LIKE '% '
UNION SELECT hostname, name, 'double_space' FROM b WHERE strpos(name, '  ') > 0
UNION SELECT hostname, name, 'case_clash' FROM b WHERE nc > 1
