-- The greatest typed reading of each id as it was sent, if it has a truck.
-- uses: placed_readings
SELECT * EXCLUDE (as_sent, place) FROM placed_readings WHERE place = 1 AND id_camion IS NOT NULL
