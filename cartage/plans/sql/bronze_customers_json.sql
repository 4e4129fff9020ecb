-- Delivered customer lines; a number counts only if it is written as an integer.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(linea) AND regexp_matches(linea, '^\s*\{') THEN linea::JSON END AS object
    FROM clientes_json
    WHERE trim(linea, ' ') <> ''
)
SELECT
    id_linea,
    recibido_en,
    try_cast(regexp_extract((object -> 'id_cliente')::VARCHAR, '^-?\d+$') AS BIGINT) AS id_cliente,
    object ->> 'segmento' AS segmento,
    object ->> 'ciudad' AS ciudad,
    try_cast(regexp_extract((object -> 'antiguedad_meses')::VARCHAR, '^-?\d+$') AS INT) AS antiguedad_meses,
    object IS NULL AS malformed
FROM parsed
