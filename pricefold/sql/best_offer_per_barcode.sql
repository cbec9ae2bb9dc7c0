SELECT barcode,
  arg_min(retailer_id, (list_price, retailer_id, banner_id)) AS retailer_id,
  arg_min(banner_id, (list_price, retailer_id, banner_id)) AS banner_id,
  arg_min(alias_name, (list_price, retailer_id, banner_id)) AS store_name,
  min(list_price) AS list_price, max(list_price) AS max_price, CAST(count(*) AS BIGINT) AS n_offers
FROM shown GROUP BY barcode
