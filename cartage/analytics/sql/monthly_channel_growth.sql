-- Each channel's month against the month before, its year so far and the other channels.
-- uses: gold_monthly_channel_sales
SELECT
    m.anio,
    m.mes,
    m.canal,
    m.ventas_totales,
    p.ventas_totales AS previous_total,
    m.ventas_totales / nullif(p.ventas_totales, 0) AS growth_factor,
    sum(m.ventas_totales) OVER (PARTITION BY m.canal, m.anio ORDER BY m.mes) AS year_to_date,
    m.ventas_totales / nullif(sum(m.ventas_totales) OVER (PARTITION BY m.anio, m.mes), 0) AS month_share
FROM gold_monthly_channel_sales m
LEFT JOIN gold_monthly_channel_sales p
    ON m.canal IS NOT DISTINCT FROM p.canal AND m.anio * 12 + m.mes = p.anio * 12 + p.mes + 1
WHERE m.anio IS NOT NULL
