SELECT q.request_id, q.barcode, q.bundle, count(o.barcode) AS n_offers, min(o.list_price) AS list_price,
       arg_min(o.retailer_id, (o.list_price, o.retailer_id, o.banner_id)) AS retailer_id,
       arg_min(o.banner_id, (o.list_price, o.retailer_id, o.banner_id)) AS banner_id
FROM (SELECT DISTINCT r.request_id, r.barcode,
             (SELECT max((a.landed_at, a.bundle)) FROM arrivals a WHERE a.landed_at <= r.requested_at)[2] AS bundle
      FROM barcode_requests r) q
LEFT JOIN (SELECT s.* FROM snapshot s JOIN retailers USING (bundle, retailer_id, banner_id)) o
  ON o.bundle = q.bundle AND o.barcode = q.barcode
GROUP BY ALL
