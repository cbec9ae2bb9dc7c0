SELECT barcode, description, brand, list_price, retailer_id, banner_id, store_name, banner_url FROM offers
