WITH c AS (SELECT hostname, max(id) AS as_of_id FROM fs_scan_history WHERE scan_time_start <= TIMESTAMP '2024-04-01 00:00:00' GROUP BY hostname),
cs AS (SELECT h.scan_uuid, c.as_of_id FROM c JOIN fs_scan_history h ON h.id = c.as_of_id)
SELECT cs.as_of_id, i.hostname, i.scan_uuid, i.name, i.type, i.size_bytes, i.permissions_num, i.user_id, i.last_modification_time
FROM fs_index i JOIN cs USING (scan_uuid)
