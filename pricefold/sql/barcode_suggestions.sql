SELECT barcode, suggested_barcode, CASE WHEN same_code THEN 'same_code' ELSE 'one_slip' END AS reason, n_requests
FROM (
  SELECT a.barcode, k.barcode AS suggested_barcode, a.n_requests, ltrim(a.typed, '0') = ltrim(k.barcode, '0') AS same_code,
    abs(length(a.typed) - length(k.barcode)) <= 1 AND damerau_levenshtein(a.typed, k.barcode) = 1 AS one_slip
  FROM (SELECT barcode, count(DISTINCT request_id) AS n_requests, regexp_replace(barcode,
          '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g') AS typed
        FROM requests WHERE barcode NOT IN (SELECT barcode FROM offers) GROUP BY barcode) a,
    (SELECT DISTINCT barcode FROM offers) k
  WHERE a.typed <> '')
WHERE same_code OR one_slip
