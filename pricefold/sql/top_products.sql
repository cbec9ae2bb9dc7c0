SELECT CAST(row_number() OVER (ORDER BY n_offers DESC, barcode, description, brand NULLS LAST) AS INTEGER)
         AS position, barcode, description, brand, CAST(n_offers AS BIGINT) AS n_offers
FROM stats ORDER BY n_offers DESC, barcode, description, brand NULLS LAST LIMIT 20
