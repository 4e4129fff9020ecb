-- Each truck's alerts, bundled while they are at most two minutes apart.
-- uses: live_events_decode
WITH marked AS (
    SELECT *, if(epoch(event_time - lag(event_time) OVER truck) <= 120, 0, 1) AS opens
    FROM live_events_decode
    WHERE id_camion IS NOT NULL AND (estado = 'RETRASADO' OR velocidad < 20)
    WINDOW truck AS (PARTITION BY id_camion ORDER BY event_time)
)
SELECT id_camion, min(event_time) AS started, max(event_time) AS ended, count(*) AS alerts, min(velocidad) AS min_speed
FROM (SELECT *, sum(opens) OVER (PARTITION BY id_camion ORDER BY event_time) AS episode_no FROM marked)
GROUP BY id_camion, episode_no
