-- Each truck's unbroken spells of one state.
-- uses: silver_telemetry_clean
WITH marked AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        if(estado = lag(estado) OVER in_order AND epoch(fecha_hora - lag(fecha_hora) OVER in_order) <= 3600, 0, 1)
            AS opens
    FROM silver_telemetry_clean
    WHERE fecha_hora IS NOT NULL AND estado IS NOT NULL
    WINDOW in_order AS (PARTITION BY id_camion ORDER BY fecha_hora, estado)
)
SELECT
    id_camion,
    spell_no,
    estado,
    min(fecha_hora) AS started,
    max(fecha_hora) AS ended,
    date_diff('second', started, ended) AS n_seconds,
    count(*) AS n_readings
FROM (SELECT *, sum(opens) OVER (PARTITION BY id_camion ORDER BY place)::BIGINT AS spell_no FROM marked)
GROUP BY id_camion, spell_no, estado
