SELECT source_file, line_no, f[1] AS hostname, f[2] AS scan_uuid, f[3] AS checksum_type, f[4] AS checksum, f[5] AS name
FROM (SELECT source_file, line_no, string_split(line, chr(9)) AS f FROM listing_lines
      WHERE regexp_matches(source_file, '(^|/)checksum_[^/]+_[0-9]{8}\.lst\.tsv(\.gz)?$'))
WHERE len(f) = 5 AND regexp_full_match(f[4], '[0-9a-fA-F]{32}')
