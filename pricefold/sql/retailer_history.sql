SELECT retailer_id, banner_id, bundle AS from_bundle,
       lead(bundle) OVER (PARTITION BY retailer_id, banner_id ORDER BY landed_at, bundle) AS to_bundle,
       legal_name, banner_name, banner_url
FROM (
  SELECT r.*, a.landed_at, row_number() OVER w AS n,
         (lag(legal_name) OVER w, lag(banner_name) OVER w, lag(banner_url) OVER w) AS before
  FROM retailers r JOIN arrivals a USING (bundle)
  WINDOW w AS (PARTITION BY retailer_id, banner_id ORDER BY landed_at, bundle)
) WHERE n = 1 OR (legal_name, banner_name, banner_url) IS DISTINCT FROM before
