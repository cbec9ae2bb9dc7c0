SELECT strftime(a.landed_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S%f') || '_' || regexp_replace(s.bundle, '[^A-Za-z0-9._-]', '_', 'g')
         AS version,
  s.bundle, s.retailer_id, s.banner_id, s.barcode, s.list_price, s.description, s.brand
FROM snapshot s JOIN arrivals a USING (bundle)
