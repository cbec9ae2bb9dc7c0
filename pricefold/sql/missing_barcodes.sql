SELECT q.request_id, q.barcode FROM requests q
WHERE NOT EXISTS (SELECT 1 FROM offers o WHERE o.barcode = q.barcode)
