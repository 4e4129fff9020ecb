-- The columns of the three sources, and their places in their tables.
SELECT source_table, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
FROM (VALUES
    ('ventas', [
        'id_venta', 'id_cliente', 'id_producto', 'cantidad', 'precio_unitario', 'descuento', 'fecha', 'canal',
        'tienda', 'pais', 'monto'
    ]),
    ('clientes', ['id_cliente', 'segmento', 'ciudad', 'antiguedad_meses']),
    ('gps_camiones', [
        'id_evento', 'id_camion', 'zona', 'estado', 'velocidad', 'toneladas', 'capacidad_patio', 'fecha_hora'
    ])
) sources (source_table, names)
