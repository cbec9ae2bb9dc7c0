SELECT a.retailer_id, a.banner_id, b.retailer_id AS other_retailer_id, b.banner_id AS other_banner_id,
       count(*) AS n_shared, count(*) FILTER (a.list_price < b.list_price) AS n_cheaper,
       count(*) FILTER (a.list_price > b.list_price) AS n_dearer,
       CAST(sum(a.list_price) AS DECIMAL(20, 2)) AS total, CAST(sum(b.list_price) AS DECIMAL(20, 2)) AS other_total
FROM (SELECT p.* FROM cur_prices p JOIN cur_retailers USING (retailer_id, banner_id)) a
JOIN (SELECT p.* FROM cur_prices p JOIN cur_retailers USING (retailer_id, banner_id)) b
  ON a.barcode = b.barcode AND (a.retailer_id, a.banner_id) < (b.retailer_id, b.banner_id)
GROUP BY ALL
