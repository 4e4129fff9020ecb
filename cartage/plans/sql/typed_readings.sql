-- Every raw reading in its proper types, beside the row as it was sent. Text that does not fit is null.
SELECT
    try_cast(regexp_extract(id_evento, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS id_evento,
    id_camion,
    zona,
    estado,
    try_cast(regexp_extract(velocidad, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS velocidad,
    try_cast(regexp_extract(toneladas, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS toneladas,
    try_cast(regexp_extract(capacidad_patio, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INT) AS capacidad_patio,
    try_cast(
        regexp_extract(fecha_hora, '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP
    ) AS fecha_hora,
    gps_camiones AS as_sent
FROM gps_camiones
