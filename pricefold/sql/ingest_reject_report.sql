SELECT f.bundle, f.source_file, (x.source_file IS NOT NULL) AS failed,
  CAST(count(c.line_no) AS BIGINT) AS lines_read,
  CAST(count(c.line_no) FILTER (WHERE c.reject_reason IS NULL) AS BIGINT) AS lines_valid,
  CAST(count(c.line_no) FILTER (WHERE c.reject_reason = 'missing_barcode') AS BIGINT) AS missing_barcode,
  CAST(count(c.line_no) FILTER (WHERE c.reject_reason = 'bad_retailer_id') AS BIGINT) AS bad_retailer_id,
  CAST(count(c.line_no) FILTER (WHERE c.reject_reason = 'retailer_not_allowed') AS BIGINT) AS retailer_not_allowed,
  CAST(count(c.line_no) FILTER (WHERE c.reject_reason = 'bad_banner_id') AS BIGINT) AS bad_banner_id,
  CAST(count(c.line_no) FILTER (WHERE c.reject_reason = 'bad_price') AS BIGINT) AS bad_price,
  CAST(count(c.line_no) FILTER (WHERE c.reject_reason = 'missing_description') AS BIGINT) AS missing_description
FROM price_files f
LEFT JOIN failed x ON x.source_file = f.source_file
LEFT JOIN counted c ON c.source_file = f.source_file
GROUP BY f.bundle, f.source_file, x.source_file
