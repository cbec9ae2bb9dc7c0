SELECT q.request_id, q.barcode, s.position, CAST(s.retailer_id AS VARCHAR) AS retailer_id,
  CAST(s.banner_id AS VARCHAR) AS banner_id, s.alias_name AS store_name, s.price_label, s.list_price
FROM requests q JOIN shown s ON s.barcode = q.barcode
