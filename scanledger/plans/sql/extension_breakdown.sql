WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
), li AS (SELECT i.* FROM fs_index i WHERE i.scan_uuid IN (SELECT scan_uuid FROM latest)),
f AS (SELECT hostname, name, max(size_bytes) AS s, regexp_extract(name, '[^/]*$') AS base FROM li WHERE type = 'f' GROUP BY hostname, name),
e AS (SELECT *, CASE WHEN strpos(base, '.') = 0 THEN '' ELSE
   (CASE WHEN length(base) - length(regexp_extract(base, '[^.]*$')) > 1 AND length(regexp_extract(base, '[^.]*$')) > 0
    THEN lower(regexp_extract(base, '[^.]*$')) ELSE '' END) END AS extension FROM f)
SELECT hostname, extension, count(*) AS files, sum(s) AS bytes FROM e GROUP BY ALL
