WITH read AS (
  SELECT *, regexp_extract(source_file, '[^/]*$') AS file, try_strptime(line[2:20], '%Y-%m-%d %H:%M:%S') AS time,
         regexp_extract(line, '(?s)^\[[0-9: -]{19}\] \[([^\]]*)\] \[[^\]]*\] (.*)$', ['level', 'message']) AS m,
         nullif(regexp_extract(line, '(?s)^\[[0-9: -]{19}\] [^\[].*?: line [0-9]+: .*?: ERROR: (.*)$', 1), '') AS fatal
  FROM run_log_lines
),
own AS (
  SELECT *, regexp_extract(m.message, '^Starting filesystem scan v(.+) \(([^()]+)\)$', ['version', 'scan_uuid']) AS o
  FROM read WHERE file NOT LIKE 'index\_%' ESCAPE '\' AND file NOT LIKE 'checksum\_%' ESCAPE '\' AND time IS NOT NULL
),
opened AS (
  SELECT a.line_id AS run_id, a.source_file, replace(a.file, '.log', '') AS hostname, a.o.scan_uuid AS scan_uuid,
         a.o.version AS version, a.time AS started, a.line_no AS first_no,
         coalesce(min(b.line_no), 9223372036854775807) AS next_no
  FROM own a LEFT JOIN own b ON a.source_file = b.source_file AND b.line_no > a.line_no AND b.o.scan_uuid <> ''
  WHERE a.o.scan_uuid <> '' GROUP BY ALL
)
SELECT run_id, r.source_file, hostname, r.scan_uuid, r.version, started,
       arg_min(l.time, l.line_no) FILTER (l.m.message = 'Starting file indexing') AS list_start,
       arg_min(l.time, l.line_no) FILTER (l.m.message = 'Finished file indexing') AS list_finish,
       arg_min(l.time, l.line_no) FILTER (l.m.message = 'Starting checksum indexing') AS hash_start,
       arg_min(l.time, l.line_no) FILTER (l.m.message = 'Finished checksum indexing') AS hash_finish,
       count(*) FILTER (l.m.level = 'warning') AS warnings,
       arg_min(l.fatal, l.line_no) FILTER (l.fatal IS NOT NULL) AS error
FROM opened r JOIN own l ON l.source_file = r.source_file AND l.line_no >= first_no AND l.line_no < next_no
GROUP BY run_id, r.source_file, hostname, r.scan_uuid, r.version, started
