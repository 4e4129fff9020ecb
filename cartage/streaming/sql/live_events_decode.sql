-- The typed events. A number in quotes is no number, and an integer must be written as one.
-- uses: parsed_records
SELECT
    particion,
    posicion,
    recibido_en,
    object ->> 'id_camion' AS id_camion,
    event_time,
    try_cast((object -> 'lat')::VARCHAR AS DOUBLE) AS lat,
    try_cast((object -> 'lon')::VARCHAR AS DOUBLE) AS lon,
    object ->> 'zona' AS zona,
    object ->> 'estado' AS estado,
    try_cast((object -> 'velocidad')::VARCHAR AS DOUBLE) AS velocidad,
    try_cast((object -> 'toneladas')::VARCHAR AS DOUBLE) AS toneladas,
    try_cast(regexp_extract((object -> 'capacidad_patio')::VARCHAR, '^-?\d+$') AS INT) AS capacidad_patio,
    try_cast(regexp_extract((object -> 'tiempo_viaje_minutos')::VARCHAR, '^-?\d+$') AS INT) AS tiempo_viaje_minutos
FROM parsed_records
WHERE event_time IS NOT NULL
