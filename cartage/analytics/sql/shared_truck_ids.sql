-- Truck ids with at least 20 legs, of which a quarter or more are jumps.
-- uses: truck_track_legs
SELECT id_camion, count(*) AS n_legs, count(*) FILTER (jump) AS n_jumps, n_jumps / n_legs AS jump_share
FROM truck_track_legs
WHERE n_seconds <= 300
GROUP BY id_camion
HAVING n_legs >= 20 AND 4 * n_jumps >= n_legs
