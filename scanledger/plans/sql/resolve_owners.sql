WITH u AS (SELECT hostname, numeric_id, min(account_name) AS n FROM host_accounts WHERE kind = 'user' GROUP BY ALL),
g AS (SELECT hostname, numeric_id, min(account_name) AS n FROM host_accounts WHERE kind = 'group' GROUP BY ALL)
SELECT i.hostname, i.scan_uuid, i.name, i.user_id, i.group_id, coalesce(u.n, CAST(i.user_id AS VARCHAR)) AS user_name,
  coalesce(g.n, CAST(i.group_id AS VARCHAR)) AS group_name
FROM fs_index i LEFT JOIN u ON u.hostname = i.hostname AND u.numeric_id = i.user_id
LEFT JOIN g ON g.hostname = i.hostname AND g.numeric_id = i.group_id
