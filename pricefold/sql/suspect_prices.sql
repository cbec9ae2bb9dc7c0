SELECT s.bundle, s.source_file, s.line_no, s.retailer_id, s.banner_id, s.barcode, s.list_price, u.usual_price,
  s.list_price = (SELECT min(k.list_price) FROM staged k WHERE k.bundle = s.bundle AND k.retailer_id = s.retailer_id
                  AND k.banner_id = s.banner_id AND k.barcode = s.barcode) AS published
FROM staged s JOIN (
  SELECT bundle, barcode, prices[(len(prices) + 1) // 2] AS usual_price
  FROM (SELECT bundle, barcode, list(list_price ORDER BY list_price) AS prices FROM staged WHERE list_price > 0 GROUP BY ALL)
  WHERE len(prices) >= 3) u ON u.bundle = s.bundle AND u.barcode = s.barcode
WHERE s.list_price * 3 < u.usual_price OR s.list_price > u.usual_price * 3
