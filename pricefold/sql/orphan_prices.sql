SELECT p.* FROM cur_prices p
WHERE NOT EXISTS (SELECT 1 FROM cur_retailers r WHERE r.retailer_id = p.retailer_id AND r.banner_id = p.banner_id)
