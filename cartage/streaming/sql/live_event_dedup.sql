-- Each different report once.
-- uses: live_events_decode
SELECT DISTINCT * EXCLUDE (particion, posicion, recibido_en) FROM live_events_decode
