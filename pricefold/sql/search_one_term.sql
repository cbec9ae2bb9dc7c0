SELECT CAST(row_number() OVER (ORDER BY n_offers DESC, barcode, description, brand NULLS LAST) AS INTEGER)
         AS position, barcode, description, brand,
  CAST(NULLIF(min_price, 0) AS DOUBLE) AS min_price, CAST(NULLIF(max_price, 0) AS DOUBLE) AS max_price,
  CAST(n_offers AS BIGINT) AS n_offers
FROM stats WHERE description LIKE '%leche%' ESCAPE '\'
ORDER BY n_offers DESC, barcode, description, brand NULLS LAST LIMIT 20
