WITH roots AS (SELECT scan_uuid, min(name) AS root FROM fs_index WHERE depth_in_tree = 0 GROUP BY scan_uuid)
SELECT i.hostname, i.scan_uuid, i.name,
  CAST(len(list_filter(string_split(i.name, '/'), lambda x: x <> '')) - len(list_filter(string_split(r.root, '/'), lambda x: x <> '')) AS INTEGER) AS depth_in_tree,
  CASE WHEN i.name = '/' THEN '/' ELSE regexp_extract(i.name, '[^/]*$') END AS basename,
  CASE WHEN strpos(i.name, '/') = 0 THEN '.' ELSE left(i.name, length(i.name) - length(regexp_extract(i.name, '[^/]*$')) - 1) END AS parent_directory
FROM fs_index i JOIN roots r USING (scan_uuid)
WHERE r.root = '/' OR i.name = r.root OR starts_with(i.name, r.root || '/')
