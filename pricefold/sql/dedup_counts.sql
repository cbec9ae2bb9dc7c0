SELECT s.bundle, s.retailer_id, CAST(s.staged_lines AS BIGINT) AS staged_lines,
  CAST(coalesce(k.kept_prices, 0) AS BIGINT) AS kept_prices, CAST(coalesce(k.banners, 0) AS BIGINT) AS banners
FROM (SELECT bundle, retailer_id, count(*) AS staged_lines FROM staged GROUP BY bundle, retailer_id) s
LEFT JOIN (SELECT bundle, retailer_id, count(*) AS kept_prices, count(DISTINCT banner_id) AS banners
           FROM snapshot GROUP BY bundle, retailer_id) k USING (bundle, retailer_id)
