SELECT retailer_id, banner_id, barcode, list_price, description, brand FROM cur_prices
