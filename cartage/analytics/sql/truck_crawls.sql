-- Stretches of two minutes or more in which every leg of a track is slower than 20 km/h.
-- uses: truck_track_legs
WITH numbered AS (
    SELECT *, sum((NOT is_slow)::INT) OVER (PARTITION BY id_camion ORDER BY event_time) AS stretch_no
    FROM (SELECT *, coalesce(n_seconds <= 300 AND km / n_seconds * 3600 < 20, false) AS is_slow FROM truck_track_legs)
)
SELECT
    id_camion,
    min(event_time) AS started,
    arg_min(lat, event_time) AS lat,
    arg_min(lon, event_time) AS lon,
    max(event_time) AS ended,
    date_diff('second', started, ended) AS n_seconds,
    sum(km) FILTER (is_slow) AS km
FROM numbered
GROUP BY id_camion, stretch_no
HAVING date_diff('second', started, ended) >= 120
