SELECT f.bundle, f.source_file, r.reason AS reject_reason,
  CAST(count(c.line_no) AS BIGINT) AS n_lines
FROM price_files f
CROSS JOIN (SELECT unnest(['missing_barcode', 'bad_retailer_id', 'retailer_not_allowed',
                           'bad_banner_id', 'bad_price', 'missing_description']) AS reason) r
LEFT JOIN counted c ON c.source_file = f.source_file AND c.reject_reason = r.reason
GROUP BY f.bundle, f.source_file, r.reason
