-- The keys with several different rows, and the columns in which those differ.
-- uses: raw_rows_as_text, raw_columns
WITH by_column AS (
    SELECT
        source_table,
        cells[1] AS key_text,
        column_name,
        place,
        count(*) AS n_rows,
        count(DISTINCT cells) AS n_versions,
        count(DISTINCT [cells[place]]) AS n_values
    FROM raw_rows_as_text
    JOIN raw_columns USING (source_table)
    GROUP BY ALL
)
SELECT source_table, key_text, n_rows, n_versions, string_agg(column_name, ',' ORDER BY place) AS differing
FROM by_column
WHERE n_values > 1
GROUP BY ALL
