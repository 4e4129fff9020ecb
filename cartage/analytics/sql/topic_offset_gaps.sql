-- The offsets missing between neighbouring records of a shard.
SELECT
    particion,
    lag(posicion) OVER shard + 1 AS first_missing,
    posicion - 1 AS last_missing,
    posicion - first_missing AS n_missing,
    lag(recibido_en) OVER shard AS received_before,
    recibido_en AS received_after
FROM gps_mensajes
WINDOW shard AS (PARTITION BY particion ORDER BY posicion)
QUALIFY n_missing > 0
