SELECT source_file, retailer_column,
  list_filter(['id_comercio', 'id_bandera', 'id_producto', 'productos_precio_lista',
               'productos_descripcion', 'productos_marca'],
              lambda c: (c = 'id_comercio' AND retailer_column IS NOT NULL)
                   OR (c = 'id_bandera' AND has_bandera) OR (c = 'id_producto' AND has_producto)
                   OR (c = 'productos_precio_lista' AND has_precio)
                   OR (c = 'productos_descripcion' AND has_descripcion)
                   OR (c = 'productos_marca' AND has_marca)) AS bound_columns,
  retailer_column IS NOT NULL AS yields_rows
FROM bindings
