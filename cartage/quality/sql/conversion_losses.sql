-- Raw numbers and times that are not blank and still do not convert, by their shape.
-- uses: raw_rows_as_text, raw_columns
WITH texts AS (
    SELECT *, regexp_extract(text, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS whole_part
    FROM (SELECT *, cells[place] AS text FROM raw_columns JOIN raw_rows_as_text USING (source_table))
    WHERE trim(text, ' ') <> ''
)
SELECT
    source_table,
    column_name,
    regexp_replace(regexp_replace(text, '\p{L}+', 'A', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS n_rows,
    min(text) AS example
FROM texts
WHERE CASE
    WHEN column_name IN ('precio_unitario', 'descuento', 'monto', 'velocidad', 'toneladas') THEN whole_part = ''
    WHEN column_name IN ('cantidad', 'capacidad_patio') THEN try_cast(whole_part AS INT) IS NULL
    WHEN column_name = 'id_evento' THEN try_cast(whole_part AS BIGINT) IS NULL
    WHEN column_name = 'fecha' THEN try_cast(regexp_extract(text, '^ *(\d{4}-\d\d-\d\d)([ T]|$)', 1) AS DATE) IS NULL
    WHEN column_name = 'fecha_hora' THEN try_cast(
        regexp_extract(text, '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP
    ) IS NULL
END
GROUP BY ALL
