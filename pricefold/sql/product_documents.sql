SELECT barcode,
  list(description ORDER BY position)[1] AS description,
  coalesce(list(struct_pack(b := brand) ORDER BY position)[1].b, '') AS brand,
  list(struct_pack(retailer_id := CAST(retailer_id AS VARCHAR), banner_id := CAST(banner_id AS VARCHAR),
                   store_name := alias_name, price_label := price_label) ORDER BY position) AS offers
FROM shown GROUP BY barcode
