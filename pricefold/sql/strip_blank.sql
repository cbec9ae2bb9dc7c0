SELECT raw, stripped, stripped = '' AS blank FROM (
  SELECT raw, regexp_replace(coalesce(raw, ''),
    '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS stripped
  FROM (SELECT DISTINCT productos_marca AS raw FROM price_lines))
