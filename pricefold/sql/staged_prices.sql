SELECT bundle, source_file, line_no, retailer_id, banner_id, barcode, list_price, description, brand FROM staged
