WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
),
r AS (SELECT DISTINCT hostname, name, checksum FROM fs_checksum WHERE scan_uuid IN (SELECT scan_uuid FROM latest) AND (name LIKE '/bin/%' OR name LIKE '/usr/bin/%' OR name LIKE '/usr/sbin/%' OR name LIKE '/usr/lib/%' OR name LIKE '/etc/%')),
pd AS (SELECT name, checksum, count(*) AS hosts FROM r GROUP BY ALL),
cm AS (SELECT name, checksum AS common_checksum, hosts AS hosts_with_common FROM pd QUALIFY row_number() OVER (PARTITION BY name ORDER BY hosts DESC, checksum) = 1),
t AS (SELECT name, count(DISTINCT hostname) AS hosts_total FROM r GROUP BY name)
SELECT r.hostname, r.name, r.checksum, cm.common_checksum, cm.hosts_with_common, t.hosts_total
FROM r JOIN cm USING (name) JOIN t USING (name) WHERE t.hosts_total >= 3 AND r.checksum <> cm.common_checksum
