SELECT barcode, CAST(count(DISTINCT (description, brand)) AS BIGINT) AS n_variants,
  CAST(count(*) AS BIGINT) AS n_offers
FROM cur_prices GROUP BY barcode HAVING count(DISTINCT (description, brand)) >= 2
