SELECT raw, kind, CASE WHEN kind = 'ok' THEN price END AS price FROM (
  SELECT raw, price,
    CASE WHEN s = '' THEN 'blank'
         WHEN NOT (regexp_full_match(s,
                     '[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?')
                   OR regexp_full_match(lower(s), '[+-]?inf(inity)?')) THEN 'not_a_number'
         WHEN regexp_full_match(lower(s), '[+-]?inf(inity)?') OR price IS NULL THEN 'too_large'
         ELSE 'ok' END AS kind
  FROM (SELECT raw, s, TRY_CAST(replace(s, '_', '') AS DECIMAL(10, 2)) AS price FROM (
    SELECT raw, regexp_replace(coalesce(raw, ''),
      '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS s
    FROM (SELECT DISTINCT productos_precio_lista AS raw FROM price_lines))))
