SELECT retailer_id, banner_id, display_name,
  CASE WHEN retailer_id = 10 AND display_name IN ('Express', 'Market') THEN 'Carrefour ' || display_name
       ELSE display_name END AS store_name
FROM (SELECT retailer_id, banner_id,
        CASE WHEN banner_name IS NULL OR banner_name = '' THEN legal_name ELSE banner_name END AS display_name
      FROM cur_retailers)
