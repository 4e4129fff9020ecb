-- Each truck's spells of reporting that over five silent minutes follow. A clock far ahead gives way to the arrival.
-- uses: live_events_decode
WITH signs AS (
    SELECT *, if(date_diff('second', recibido_en, event_time) > 60, date_trunc('second', recibido_en), event_time) AS seen
    FROM live_events_decode
    WHERE id_camion IS NOT NULL
),
gaps AS (
    SELECT *, date_diff('second', lag(seen) OVER (PARTITION BY id_camion ORDER BY seen), seen) AS gap FROM signs
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY id_camion ORDER BY seen) AS spell_no FROM gaps
)
SELECT
    id_camion,
    min(seen) OVER spell AS first_seen,
    seen AS last_seen,
    count(*) OVER spell AS n_events,
    lat,
    lon,
    zona,
    estado
FROM numbered
WINDOW spell AS (PARTITION BY id_camion, spell_no)
QUALIFY row_number() OVER (spell ORDER BY seen DESC, lat DESC, lon DESC, zona DESC, estado DESC) = 1
    AND date_diff('second', seen, max(seen) OVER ()) > 300
