-- Every row of the three sources as a list of texts.
SELECT 'ventas' AS source_table, [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM ventas)
UNION ALL
SELECT 'clientes', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM clientes)
UNION ALL
SELECT 'gps_camiones', [*COLUMNS(*)] FROM gps_camiones
