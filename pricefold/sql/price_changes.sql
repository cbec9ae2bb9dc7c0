SELECT v.bundle, k.retailer_id, k.banner_id, k.barcode, s.list_price, p.list_price AS previous_price,
       CAST(s.list_price - p.list_price AS DECIMAL(11, 2)) AS difference
FROM (SELECT bundle, lag(bundle) OVER (ORDER BY landed_at, bundle) AS before FROM arrivals) v
JOIN (SELECT DISTINCT bundle, retailer_id, banner_id, barcode FROM snapshot) k ON k.bundle IN (v.bundle, v.before)
LEFT JOIN snapshot s ON s.bundle = v.bundle AND s.retailer_id = k.retailer_id AND s.banner_id = k.banner_id
  AND s.barcode = k.barcode
LEFT JOIN snapshot p ON p.bundle = v.before AND p.retailer_id = k.retailer_id AND p.banner_id = k.banner_id
  AND p.barcode = k.barcode
GROUP BY ALL
