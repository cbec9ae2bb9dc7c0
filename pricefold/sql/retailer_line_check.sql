SELECT source_file, line_no, kept,
  CASE WHEN kept THEN r_id END AS retailer_id, CASE WHEN kept THEN b_id END AS banner_id,
  coalesce(kept AND row_number() OVER (PARTITION BY bundle, kept, r_id, b_id
                                       ORDER BY source_file DESC, line_no DESC) > 1, false) AS overwritten
FROM retailer_kept
