SELECT source_file, line_no, CAST(retailer_id AS VARCHAR) AS id_comercio, CAST(banner_id AS VARCHAR) AS id_bandera,
  barcode_t AS id_producto,
  CAST(TRY_CAST(replace(price_t, '_', '') AS DOUBLE) AS VARCHAR) AS productos_precio_lista,
  desc_t AS productos_descripcion, brand_t AS productos_marca
FROM counted WHERE reject_reason IS NULL
