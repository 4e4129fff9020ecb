-- How far events lag behind the newest event that arrived strictly before them.
-- uses: live_events_decode
WITH lags AS (
    SELECT *, greatest(0, date_diff('second', event_time, max(event_time) OVER arrived_before)) AS behind
    FROM live_events_decode
    WINDOW arrived_before AS (ORDER BY epoch_us(recibido_en) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    date_trunc('hour', recibido_en) AS arrival_hour,
    zona,
    count(*) AS n_events,
    count(*) FILTER (behind > 0) AS out_of_order,
    count(*) FILTER (behind > 60) AS beyond_minute,
    count(*) FILTER (behind > 600) AS beyond_ten_minutes,
    max(behind) AS max_lag_seconds
FROM lags
GROUP BY ALL
