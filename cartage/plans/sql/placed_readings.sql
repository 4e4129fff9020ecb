-- The typed readings, each with its place among those that were sent with the same id; the greatest is first.
-- uses: typed_readings
SELECT *, row_number() OVER (
    PARTITION BY as_sent.id_evento
    ORDER BY id_camion DESC, zona DESC, estado DESC, velocidad DESC, toneladas DESC, capacidad_patio DESC,
        fecha_hora DESC, as_sent.velocidad DESC, as_sent.toneladas DESC, as_sent.capacidad_patio DESC,
        as_sent.fecha_hora DESC
) AS place
FROM typed_readings
