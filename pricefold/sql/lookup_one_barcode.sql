SELECT s.barcode, s.position, CAST(s.retailer_id AS VARCHAR) AS retailer_id,
  CAST(s.banner_id AS VARCHAR) AS banner_id, s.alias_name AS store_name, s.price_label
FROM shown s
WHERE s.barcode = (SELECT barcode FROM requests GROUP BY barcode ORDER BY count(*) DESC, barcode LIMIT 1)
