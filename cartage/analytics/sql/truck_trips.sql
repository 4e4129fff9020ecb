-- Tracks cut into trips at pauses of more than five minutes.
-- uses: truck_track_legs
WITH numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY id_camion ORDER BY event_time)::BIGINT AS trip_no
    FROM (SELECT *, n_seconds IS NULL OR n_seconds > 300 AS opens FROM truck_track_legs)
)
SELECT
    id_camion,
    trip_no,
    min(event_time) AS started,
    max(event_time) AS ended,
    date_diff('second', started, ended) / 60 AS trip_minutes,
    count(*) AS n_fixes,
    coalesce(sum(km) FILTER (NOT opens AND NOT jump), 0) AS km,
    count(*) FILTER (NOT opens AND jump) AS n_jumps
FROM numbered
GROUP BY id_camion, trip_no
