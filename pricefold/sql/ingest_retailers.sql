SELECT bundle, retailer_id, banner_id, legal_name, banner_name, banner_url FROM retailers
