SELECT retailer_id, banner_id, legal_name, banner_name, banner_url, last_bundle FROM (
  SELECT k.r_id AS retailer_id, k.b_id AS banner_id, k.comercio_razon_social AS legal_name,
    k.comercio_bandera_nombre AS banner_name, k.comercio_bandera_url AS banner_url, k.bundle AS last_bundle,
    row_number() OVER (PARTITION BY k.r_id, k.b_id
                       ORDER BY a.landed_at DESC, k.bundle DESC, k.source_file DESC, k.line_no DESC) AS rn
  FROM retailer_kept k JOIN arrivals a USING (bundle) WHERE k.kept
) WHERE rn = 1
