-- Common steps of a feed load, as CTEs over the feed tables.
-- Allowed retailers: 9, 10, 12, 15.  Whitespace is Python's str.isspace():
-- Unicode separators plus tab, line feed, vertical tab, form feed, carriage
-- return, U+001C..U+001F and U+0085.
WITH
entries AS (
  SELECT DISTINCT bundle, landed_at, entry_path, member_path, status FROM bundle_entries
),
arrivals AS (
  SELECT bundle, min(landed_at) AS landed_at FROM entries GROUP BY bundle
),
latest AS (
  SELECT bundle FROM arrivals ORDER BY landed_at DESC, bundle DESC LIMIT 1
),
date_folder AS (
  SELECT bundle, max(split_part(entry_path, '/', 1)) AS folder
  FROM entries
  WHERE strpos(entry_path, '/') > 0
    AND regexp_full_match(split_part(entry_path, '/', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  GROUP BY bundle
),
entry_named AS (
  SELECT e.bundle, e.entry_path, e.corrupt, d.folder,
         CASE WHEN strpos(e.entry_path, '/') > 0
              THEN regexp_extract(e.entry_path, '^(.*)/[^/]*$', 1) ELSE '' END AS parent,
         regexp_extract(e.entry_path, '[^/]*$', 0) AS name
  FROM (SELECT bundle, entry_path, bool_or(coalesce(status = 'corrupt', false)) AS corrupt
        FROM entries GROUP BY bundle, entry_path) e
  LEFT JOIN date_folder d USING (bundle)
),
entry_decided AS (
  SELECT *,
    CASE WHEN NOT (CASE WHEN folder IS NULL THEN parent = '' ELSE parent = folder END) THEN 'outside_folder'
         WHEN NOT ends_with(name, '.zip') THEN 'ignored'
         WHEN coalesce(TRY_CAST(regexp_extract(name, 'comercio-sepa-([0-9]+)', 1) AS HUGEINT)
                       NOT IN (9, 10, 12, 15), true) THEN 'omitted'
         WHEN corrupt THEN 'unreadable'
         ELSE 'selected' END AS decision,
    TRY_CAST(NULLIF(regexp_extract(name, 'comercio-sepa-([0-9]+)', 1), '') AS INTEGER) AS retailer_id
  FROM entry_named
),
member_ranked AS (
  SELECT bundle, entry_path, member_path, regexp_extract(member_path, '[^/]*$', 0) AS member_name,
         row_number() OVER (PARTITION BY bundle, entry_path, regexp_extract(member_path, '[^/]*$', 0)
                            ORDER BY length(member_path) - length(replace(member_path, '/', '')), member_path) AS rn
  FROM entries WHERE member_path IS NOT NULL
),
selection AS (
  SELECT d.bundle, d.entry_path, d.decision, d.retailer_id,
         CASE WHEN d.decision = 'selected' THEN p.member_path END AS price_member,
         CASE WHEN d.decision = 'selected' THEN r.member_path END AS retailer_member
  FROM entry_decided d
  LEFT JOIN member_ranked p ON p.bundle = d.bundle AND p.entry_path = d.entry_path
        AND p.member_name = 'productos.csv' AND p.rn = 1
  LEFT JOIN member_ranked r ON r.bundle = d.bundle AND r.entry_path = d.entry_path
        AND r.member_name = 'comercio.csv' AND r.rn = 1
),
header_names AS (
  SELECT source_file, bundle, kind,
         string_split(regexp_replace(regexp_replace(header, '^\x{FEFF}', ''), '[\r\n]+$', ''), '|') AS names
  FROM file_headers
),
bindings AS (
  SELECT source_file, bundle,
         list_filter(names, lambda n: contains(lower(replace(replace(n, ' ', ''), chr(65279), '')), 'id_comercio'))[1]
           AS retailer_column,
         list_contains(names, 'id_bandera') AS has_bandera,
         list_contains(names, 'id_producto') AS has_producto,
         list_contains(names, 'productos_precio_lista') AS has_precio,
         list_contains(names, 'productos_descripcion') AS has_descripcion,
         list_contains(names, 'productos_marca') AS has_marca
  FROM header_names WHERE kind = 'productos'
),
stripped AS (
  SELECT l.source_file, l.line_no, l.bundle,
    regexp_replace(coalesce(CASE WHEN b.has_producto THEN l.id_producto END, ''),
      '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS barcode_t,
    regexp_replace(coalesce(l.id_comercio, ''),
      '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS retailer_t,
    regexp_replace(coalesce(CASE WHEN b.has_bandera THEN l.id_bandera END, ''),
      '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS banner_t,
    regexp_replace(coalesce(CASE WHEN b.has_precio THEN l.productos_precio_lista END, ''),
      '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS price_t,
    regexp_replace(coalesce(CASE WHEN b.has_descripcion THEN l.productos_descripcion END, ''),
      '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS desc_t,
    regexp_replace(coalesce(CASE WHEN b.has_marca THEN l.productos_marca END, ''),
      '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS brand_t
  FROM price_lines l JOIN bindings b USING (source_file)
  WHERE b.retailer_column IS NOT NULL
),
validated AS (
  SELECT *,
    CASE WHEN barcode_t = '' THEN 'missing_barcode'
         WHEN NOT regexp_full_match(retailer_t, '[+-]?[0-9](_?[0-9])*') THEN 'bad_retailer_id'
         WHEN coalesce(TRY_CAST(replace(retailer_t, '_', '') AS HUGEINT) NOT IN (9, 10, 12, 15), true)
           THEN 'retailer_not_allowed'
         WHEN NOT regexp_full_match(banner_t, '[+-]?[0-9](_?[0-9])*') THEN 'bad_banner_id'
         WHEN NOT (regexp_full_match(price_t,
                     '[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?')
                   OR regexp_full_match(lower(price_t), '[+-]?inf(inity)?')) THEN 'bad_price'
         WHEN desc_t = '' THEN 'missing_description'
    END AS reject_reason,
    TRY_CAST(replace(retailer_t, '_', '') AS INTEGER) AS retailer_id,
    TRY_CAST(replace(banner_t, '_', '') AS INTEGER) AS banner_id,
    CASE WHEN NOT regexp_full_match(lower(price_t), '[+-]?inf(inity)?')
         THEN TRY_CAST(replace(price_t, '_', '') AS DECIMAL(10, 2)) END AS price_dec
  FROM stripped
),
price_files AS (
  SELECT bundle, bundle || '/' || entry_path || '/' || price_member AS source_file
  FROM selection WHERE decision = 'selected' AND price_member IS NOT NULL
),
load_lines AS (
  SELECT v.*, (v.reject_reason IS NULL AND (v.price_dec IS NULL OR v.banner_id IS NULL)) AS fatal
  FROM validated v WHERE v.source_file IN (SELECT source_file FROM price_files)
),
failed AS (
  SELECT bundle, source_file, count(*) AS fatal_lines, min(line_no) AS first_fatal_line
  FROM load_lines WHERE fatal GROUP BY bundle, source_file
),
counted AS (
  SELECT * FROM load_lines WHERE source_file NOT IN (SELECT source_file FROM failed)
),
staged AS (
  SELECT bundle, source_file, line_no, retailer_id, banner_id, barcode_t AS barcode,
         price_dec AS list_price, desc_t AS description, NULLIF(brand_t, '') AS brand
  FROM counted WHERE reject_reason IS NULL
),
snapshot AS (
  SELECT bundle, retailer_id, banner_id, barcode, list_price, description, brand FROM (
    SELECT *, row_number() OVER (PARTITION BY bundle, retailer_id, banner_id, barcode
                                 ORDER BY list_price, description, brand NULLS LAST) AS rn
    FROM staged) WHERE rn = 1
),
retailer_files AS (
  SELECT bundle, bundle || '/' || entry_path || '/' || retailer_member AS source_file
  FROM selection WHERE decision = 'selected' AND retailer_member IS NOT NULL
),
retailer_checked AS (
  SELECT r.*,
    regexp_replace(coalesce(r.id_comercio, ''),
      '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS rt,
    regexp_replace(coalesce(r.id_bandera, ''),
      '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS bt
  FROM retailer_lines r WHERE r.source_file IN (SELECT source_file FROM retailer_files)
),
retailer_passed AS (
  SELECT *,
    (regexp_full_match(rt, '[+-]?[0-9](_?[0-9])*')
     AND coalesce(TRY_CAST(replace(rt, '_', '') AS HUGEINT) IN (9, 10, 12, 15), false)
     AND regexp_full_match(bt, '[+-]?[0-9](_?[0-9])*')) AS passes,
    TRY_CAST(replace(rt, '_', '') AS INTEGER) AS r_id,
    TRY_CAST(replace(bt, '_', '') AS INTEGER) AS b_id
  FROM retailer_checked
),
retailer_kept AS (
  SELECT *, passes AND b_id IS NOT NULL
      AND source_file NOT IN (SELECT source_file FROM retailer_passed WHERE passes AND b_id IS NULL) AS kept
  FROM retailer_passed
),
retailers AS (
  SELECT bundle, r_id AS retailer_id, b_id AS banner_id, comercio_razon_social AS legal_name,
         comercio_bandera_nombre AS banner_name, comercio_bandera_url AS banner_url FROM (
    SELECT *, row_number() OVER (PARTITION BY bundle, r_id, b_id ORDER BY source_file DESC, line_no DESC) AS rn
    FROM retailer_kept WHERE kept) WHERE rn = 1
),
cur_prices AS (
  SELECT retailer_id, banner_id, barcode, list_price, description, brand
  FROM snapshot WHERE bundle = (SELECT bundle FROM latest)
),
cur_retailers AS (
  SELECT retailer_id, banner_id, legal_name, banner_name, banner_url
  FROM retailers WHERE bundle = (SELECT bundle FROM latest)
),
offers AS (
  SELECT p.barcode, p.description, p.brand, CAST(p.list_price AS DOUBLE) AS list_price,
         p.retailer_id, p.banner_id,
         CASE WHEN r.banner_name IS NULL OR r.banner_name = '' THEN r.legal_name ELSE r.banner_name END AS store_name,
         r.banner_url
  FROM cur_prices p JOIN cur_retailers r USING (retailer_id, banner_id)
),
shown AS (
  SELECT o.*,
    CAST(row_number() OVER (PARTITION BY barcode ORDER BY retailer_id, banner_id) AS INTEGER) AS position,
    CASE WHEN retailer_id = 10 AND store_name IN ('Express', 'Market') THEN 'Carrefour ' || store_name
         ELSE store_name END AS alias_name,
    '$' || CASE WHEN printf('%.0f', list_price) = '-0' THEN '0' ELSE printf('%.0f', list_price) END AS price_label
  FROM offers o
),
requests AS (
  SELECT DISTINCT request_id, barcode FROM barcode_requests
),
stats AS (
  SELECT barcode, description, brand, min(list_price) AS min_price, max(list_price) AS max_price,
         count(*) AS n_offers
  FROM cur_prices GROUP BY barcode, description, brand
)
