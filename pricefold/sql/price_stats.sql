SELECT barcode, description, brand, min_price, max_price, CAST(n_offers AS BIGINT) AS n_offers FROM stats
