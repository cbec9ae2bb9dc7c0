SELECT bundle, entry_path, decision, retailer_id, price_member, retailer_member FROM selection
