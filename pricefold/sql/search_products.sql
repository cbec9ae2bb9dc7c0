SELECT search_id, position, barcode, description, brand, min_price, max_price, n_offers FROM (
  SELECT a.search_id, a.max_results,
    CAST(row_number() OVER (PARTITION BY a.search_id
                            ORDER BY s.n_offers DESC, s.barcode, s.description, s.brand NULLS LAST) AS INTEGER)
      AS position,
    s.barcode, s.description, s.brand,
    CAST(NULLIF(s.min_price, 0) AS DOUBLE) AS min_price, CAST(NULLIF(s.max_price, 0) AS DOUBLE) AS max_price,
    CAST(s.n_offers AS BIGINT) AS n_offers
  FROM (SELECT DISTINCT search_id, term, max_results FROM search_requests) a
  JOIN stats s ON s.description LIKE '%' || a.term || '%' ESCAPE '\'
) WHERE max_results IS NULL OR position <= max_results
