-- The fifty newest rows of the fleet's figures.
-- uses: live_fleet_kpis
SELECT row_number() OVER (ORDER BY inicio_ventana DESC, zona NULLS FIRST)::INT AS rank_no, *
FROM live_fleet_kpis
QUALIFY rank_no <= 50
