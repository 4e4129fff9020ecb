-- Nulls, empty texts, distinct values, the longest and the most frequent value of every raw column.
-- uses: raw_rows_as_text, raw_columns
WITH frequencies AS (
    SELECT source_table, column_name, cells[place] AS cell, count(cells) AS n
    FROM raw_columns
    LEFT JOIN raw_rows_as_text USING (source_table)
    GROUP BY ALL
)
SELECT
    source_table,
    column_name,
    sum(n)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS n_empty,
    count(cell) AS n_distinct,
    max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    max(n) FILTER (cell IS NOT NULL) AS top_count
FROM frequencies
GROUP BY ALL
