SELECT raw, regexp_full_match(s, '[+-]?[0-9](_?[0-9])*') AS is_integer,
  CASE WHEN regexp_full_match(s, '[+-]?[0-9](_?[0-9])*') THEN TRY_CAST(replace(s, '_', '') AS BIGINT) END AS value
FROM (
  SELECT raw, regexp_replace(raw,
    '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS s
  FROM (SELECT id_comercio AS raw FROM price_lines UNION SELECT id_bandera FROM price_lines
        UNION SELECT id_comercio FROM retailer_lines UNION SELECT id_bandera FROM retailer_lines)
  WHERE raw IS NOT NULL)
