-- Spellings of a code other than its most frequent one.
-- uses: raw_rows_as_text, raw_columns
WITH spellings AS (
    SELECT source_table, column_name, cells[place] AS spelling, count(*) AS n_rows
    FROM raw_columns
    JOIN raw_rows_as_text USING (source_table)
    WHERE column_name IN ('canal', 'tienda', 'pais', 'segmento', 'ciudad', 'id_camion', 'zona', 'estado')
        AND trim(cells[place], ' ') <> ''
    GROUP BY ALL
)
SELECT source_table, column_name, spelling, first(spelling) OVER same_code AS usual, n_rows
FROM spellings
WINDOW same_code AS (
    PARTITION BY source_table, column_name,
        regexp_replace(translate(lower(trim(spelling, ' ')), 'áéíóúüñ', 'aeiouun'), '\p{M}', '', 'g')
    ORDER BY n_rows DESC, spelling
)
QUALIFY spelling <> usual
