SELECT b.bundle,
  CAST((SELECT count(*) FROM selection s WHERE s.bundle = b.bundle AND s.decision = 'selected'
        AND s.price_member IS NOT NULL) AS BIGINT) AS archives_with_prices,
  CAST((SELECT count(*) FROM retailers r WHERE r.bundle = b.bundle) AS BIGINT) AS retailer_rows,
  CAST((SELECT count(*) FROM snapshot p WHERE p.bundle = b.bundle) AS BIGINT) AS price_rows,
  CAST((SELECT count(*) FROM counted c WHERE c.bundle = b.bundle AND c.reject_reason IS NOT NULL) AS BIGINT)
    AS rejected_lines,
  CAST((SELECT count(*) FROM failed x WHERE x.bundle = b.bundle) AS BIGINT) AS failed_files,
  CAST((SELECT count(*) FROM selection s WHERE s.bundle = b.bundle AND s.decision = 'omitted') AS BIGINT)
    AS omitted_archives,
  CAST((SELECT count(*) FROM selection s WHERE s.bundle = b.bundle AND s.decision = 'unreadable') AS BIGINT)
    AS unreadable_archives
FROM arrivals b
