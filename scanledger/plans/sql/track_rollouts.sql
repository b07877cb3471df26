WITH held AS (
  SELECT h.hostname, c.name, h.id, max(c.checksum) AS checksum
  FROM fs_checksum c JOIN (SELECT DISTINCT scan_uuid, id, hostname FROM fs_scan_history) h USING (scan_uuid)
  GROUP BY ALL),
steps AS (SELECT *, lag(checksum) OVER (PARTITION BY hostname, name ORDER BY id) AS old_checksum FROM held),
made AS (SELECT * FROM steps WHERE old_checksum <> checksum),
latest AS (SELECT hostname, max(id) AS id FROM held GROUP BY hostname),
now AS (SELECT hostname, name, checksum FROM held JOIN latest USING (hostname, id)),
changes AS (
  SELECT name, old_checksum, checksum AS new_checksum, count(DISTINCT hostname) AS hosts,
         min(id) AS first_id, max(id) AS last_id, arg_min(hostname, id) AS first_hostname
  FROM made GROUP BY ALL)
SELECT c.*,
  (SELECT count(*) FROM now n WHERE n.name = c.name AND n.checksum = c.old_checksum AND NOT EXISTS (
     SELECT 1 FROM made m WHERE m.hostname = n.hostname AND m.name = c.name
       AND m.old_checksum = c.old_checksum AND m.checksum = c.new_checksum)) AS behind,
  (SELECT count(*) FROM now n WHERE n.name = c.name AND n.checksum = c.old_checksum AND EXISTS (
     SELECT 1 FROM made m WHERE m.hostname = n.hostname AND m.name = c.name
       AND m.old_checksum = c.old_checksum AND m.checksum = c.new_checksum)) AS reverted
FROM changes c
