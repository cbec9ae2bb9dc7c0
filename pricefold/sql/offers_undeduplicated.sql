SELECT barcode, description, brand, list_price, retailer_id, banner_id, store_name, banner_url FROM (
  SELECT p.barcode, p.description, p.brand, CAST(p.list_price AS DOUBLE) AS list_price, p.retailer_id, p.banner_id,
    CASE WHEN r.banner_name IS NULL OR r.banner_name = '' THEN r.legal_name ELSE r.banner_name END AS store_name,
    r.banner_url,
    row_number() OVER (PARTITION BY p.barcode, p.retailer_id, p.banner_id
                       ORDER BY p.list_price, p.description, p.brand NULLS LAST) AS rn
  FROM staged p JOIN cur_retailers r USING (retailer_id, banner_id)
  WHERE p.bundle = (SELECT bundle FROM latest)
) WHERE rn = 1
