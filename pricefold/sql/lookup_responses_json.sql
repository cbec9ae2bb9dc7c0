SELECT q.request_id, CASE WHEN d.json IS NULL THEN 404 ELSE 200 END AS status,
  coalesce(d.json, CAST(to_json(struct_pack(error := 'Producto no encontrado', id_producto := q.barcode)) AS VARCHAR))
    AS body
FROM requests q LEFT JOIN (
  SELECT barcode, CAST(to_json(struct_pack(
      id_producto := barcode,
      nombre_producto := list(description ORDER BY position)[1],
      marca_producto := coalesce(list(struct_pack(b := brand) ORDER BY position)[1].b, ''),
      comercios := list(struct_pack(id_comercio := CAST(retailer_id AS VARCHAR),
                                    id_bandera := CAST(banner_id AS VARCHAR),
                                    nombre_comercio := alias_name,
                                    precio_producto := price_label) ORDER BY position))) AS VARCHAR) AS json
  FROM shown GROUP BY barcode) d ON d.barcode = q.barcode
