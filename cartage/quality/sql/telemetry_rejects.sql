-- The raw readings that cleaning drops, with the reason and the number of exact repeats.
-- uses: placed_readings
SELECT *, count(*) AS n_rows
FROM (
    SELECT as_sent.*, CASE WHEN place > 1 THEN 'duplicate' ELSE 'no_truck' END AS reason
    FROM placed_readings
    WHERE place > 1 OR id_camion IS NULL
)
GROUP BY ALL
