SELECT h.source_file, h.kind, s.decision AS entry_decision,
  coalesce(s.decision = 'selected'
           AND e.member_path = CASE WHEN h.kind = 'productos' THEN s.price_member ELSE s.retailer_member END
           AND (h.kind <> 'productos' OR coalesce(b.retailer_column IS NOT NULL, false)), false) AS read,
  CASE WHEN coalesce(s.decision = 'selected'
           AND e.member_path = CASE WHEN h.kind = 'productos' THEN s.price_member ELSE s.retailer_member END
           AND (h.kind <> 'productos' OR coalesce(b.retailer_column IS NOT NULL, false)), false) THEN NULL
       WHEN s.decision <> 'selected' THEN 'entry_' || s.decision
       WHEN e.member_path IS DISTINCT FROM CASE WHEN h.kind = 'productos' THEN s.price_member ELSE s.retailer_member END
         THEN 'not_first_member'
       ELSE 'no_retailer_column' END AS reason
FROM file_headers h
LEFT JOIN (SELECT DISTINCT bundle, entry_path, member_path, bundle || '/' || entry_path || '/' || member_path AS sf
           FROM entries WHERE member_path IS NOT NULL) e ON e.sf = h.source_file
LEFT JOIN selection s ON s.bundle = e.bundle AND s.entry_path = e.entry_path
LEFT JOIN bindings b ON b.source_file = h.source_file
WHERE h.kind IN ('productos', 'comercio')
