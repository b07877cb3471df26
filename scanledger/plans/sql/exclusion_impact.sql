WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
), li AS (SELECT i.* FROM fs_index i WHERE i.scan_uuid IN (SELECT scan_uuid FROM latest))
SELECT li.hostname, r.rule_id, r.pattern, count(*) AS entries, coalesce(sum(CASE WHEN type = 'f' THEN size_bytes END), 0) AS bytes
FROM li JOIN exclude_rules r ON r.enabled AND li.name LIKE replace(replace(replace(replace(replace(r.pattern, '\', '\\'), '%', '\%'), '_', '\_'), '*', '%'), '?', '_') ESCAPE '\'
GROUP BY li.hostname, r.rule_id, r.pattern
