SELECT b.bundle, b.retailer_id, b.banner_id, count(p.barcode) AS n_matched,
       exp(avg(ln(s.list_price::DOUBLE / p.list_price::DOUBLE))) AS price_change,
       100 * exp(sum(coalesce(avg(ln(s.list_price::DOUBLE / p.list_price::DOUBLE)), 0))
                 OVER (PARTITION BY b.retailer_id, b.banner_id ORDER BY b.landed_at, b.bundle)) AS price_index
FROM (SELECT *, lag(bundle) OVER (PARTITION BY retailer_id, banner_id ORDER BY landed_at, bundle) AS before
      FROM (SELECT DISTINCT bundle, landed_at, retailer_id, banner_id FROM snapshot JOIN arrivals USING (bundle))) b
JOIN snapshot s ON s.bundle = b.bundle AND s.retailer_id = b.retailer_id AND s.banner_id = b.banner_id
LEFT JOIN snapshot p ON p.bundle = b.before AND p.retailer_id = b.retailer_id AND p.banner_id = b.banner_id
  AND p.barcode = s.barcode AND p.list_price > 0 AND s.list_price > 0
  AND s.list_price <= 3 * p.list_price AND p.list_price <= 3 * s.list_price
GROUP BY b.bundle, b.landed_at, b.retailer_id, b.banner_id
