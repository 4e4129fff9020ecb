-- The ten customers with the highest spend.
-- uses: gold_customer_value
SELECT row_number() OVER (ORDER BY total_compra DESC, id_cliente)::INT AS rank_no, *
FROM gold_customer_value
QUALIFY rank_no <= 10
