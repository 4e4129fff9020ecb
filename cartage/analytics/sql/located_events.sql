-- The live events with a real position, and their map cells.
-- uses: live_events_decode
SELECT *, floor(lat * 128)::INT AS cell_y, floor(lon * 128)::INT AS cell_x
FROM live_events_decode
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
