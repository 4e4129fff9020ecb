"""Lake table names. Dashboards and other jobs depend on them."""

# Output directories for CLI reports and jobs, and all top-level directories that contain tables.
REPORTS = "reports"
RESULTS = "results"
LAYERS = ("bronze", "silver", "gold", "quarantine", REPORTS, RESULTS)

BRONZE_SALES = "bronze/ventas"
BRONZE_CUSTOMERS = "bronze/clientes"
BRONZE_TELEMETRY = "bronze/gps_camiones"

SILVER_SALES = "silver/ventas_enriquecidas"
SILVER_TELEMETRY = "silver/gps_camiones_limpio"
SILVER_APPLIED_LINES = "silver/ventas_lineas_aplicadas"
SILVER_CUSTOMERS = "silver/clientes"
SILVER_CUSTOMER_RECORDS = "silver/clientes_registros"
SILVER_CUSTOMER_HISTORY = "silver/clientes_historial"
SILVER_SALE_VERSIONS = "silver/ventas_versiones"
SILVER_EVENTS = "silver/eventos"
SILVER_UNIQUE_EVENTS = "silver/eventos_unicos"
SILVER_STATE_REPORTS = "silver/eventos_de_estado"
SILVER_EPISODE_PIECES = "silver/episodios_por_hora"
SILVER_REPORTING_PIECES = "silver/presencia_por_hora"
SILVER_ZONE_STAYS = "silver/estancias"
SILVER_TRUCK_FLOWS = "silver/flujos_por_camion"
# Per silver sales column, the table of keys whose sales have changed since the corresponding mart was last refreshed.
PENDING_KEY_TABLES = {
    column: f"silver/pendientes_{column}"
    for column in ("id_cliente", "fecha", "id_producto")
}

GOLD_CUSTOMERS = "gold/clientes"
GOLD_MONTHLY_SALES = "gold/ventas_mensuales"
GOLD_PRODUCTS = "gold/top_productos"
GOLD_FLEET = "gold/gps_resumen"
GOLD_CUSTOMER_CHANGES = "gold/clientes_cambios"
GOLD_DAILY_BUYERS = "gold/compradores_diarios"
GOLD_OFFERS = "gold/ofertas"
GOLD_STORE_TOTALS = "gold/ventas_por_tienda"

GOLD_SALES_FACTS = "gold/hechos_ventas"
GOLD_CUSTOMER_DIMENSION = "gold/dim_cliente"
GOLD_PRODUCT_DIMENSION = "gold/dim_producto"
GOLD_STORE_DIMENSION = "gold/dim_tienda"
GOLD_CHANNEL_DIMENSION = "gold/dim_canal"
GOLD_DATE_DIMENSION = "gold/dim_fecha"

GOLD_KPI_HISTORY = "gold/streaming_kpis"
GOLD_KPI_CURRENT = "gold/streaming_kpis_actuales"
GOLD_KPI_CLOSED = "gold/streaming_kpis_cerrados"
GOLD_KPI_BOARD = "gold/streaming_kpis_tablero"
GOLD_KPI_BACKFILL = "gold/kpis_historicos"
GOLD_ALERT_RATE = "gold/tasa_de_alertas"
GOLD_TRUCK_STATUS = "gold/estado_camiones"
GOLD_SPEED_COMPARISON = "gold/velocidad_comparada"
GOLD_RECOVERIES = "gold/recuperaciones"
GOLD_ZONE_FLOWS = "gold/flujos_entre_zonas"

QUARANTINE_SALES = "quarantine/ventas"
QUARANTINE_READINGS = "quarantine/gps_camiones"
QUARANTINE_SALES_LINES = "quarantine/ventas_csv"
QUARANTINE_CUSTOMER_LINES = "quarantine/clientes_json"
QUARANTINE_DOCUMENTS = "quarantine/gps_xml"
QUARANTINE_RECORDS = "quarantine/gps_mensajes"
