"""Explicit schemas for all data ingested into the lake. No reader uses schema inference."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


SALES = _build_schema(
    id_venta=_LONG,
    id_cliente=_LONG,
    id_producto=_LONG,
    cantidad=_TEXT,
    precio_unitario=_TEXT,
    descuento=_TEXT,
    fecha=_TEXT,
    canal=_TEXT,
    tienda=_TEXT,
    pais=_TEXT,
    monto=_TEXT,
)

# All-string sales schema for CSV input, where even IDs may be invalid.
SALES_TEXT = _build_schema(**dict.fromkeys(SALES.names, _TEXT))

CUSTOMERS = _build_schema(
    id_cliente=_LONG, segmento=_TEXT, ciudad=_TEXT, antiguedad_meses=_INT
)

TELEMETRY = _build_schema(
    id_evento=_TEXT,
    id_camion=_TEXT,
    zona=_TEXT,
    estado=_TEXT,
    velocidad=_TEXT,
    toneladas=_TEXT,
    capacidad_patio=_TEXT,
    fecha_hora=_TEXT,
)

# Telemetry XML: the root tag, the row tag (one per reading), and the tag that maps to fecha_hora.
XML_ROOT_TAG = "telemetria"
XML_ROW_TAG = "evento"
XML_TIME_TAG = "timestamp"
TELEMETRY_TAGS = _build_schema(
    **dict.fromkeys([*TELEMETRY.names[:-1], XML_TIME_TAG], _TEXT)
)

# The JSON payload of a streaming truck event. Only some devices send tiempo_viaje_minutos.
EVENT_PAYLOAD = _build_schema(
    id_camion=_TEXT,
    timestamp=_TEXT,
    lat=_DOUBLE,
    lon=_DOUBLE,
    zona=_TEXT,
    estado=_TEXT,
    velocidad=_DOUBLE,
    toneladas=_DOUBLE,
    capacidad_patio=_INT,
    tiempo_viaje_minutos=_INT,
)

TOPIC_RECORDS = _build_schema(
    posicion=_LONG, particion=_LONG, recibido_en=_TIME, valor=_TEXT
)
SALES_LINES = _build_schema(
    id_linea=_LONG, archivo=_TEXT, recibido_en=_TIME, linea=_TEXT
)
CUSTOMER_LINES = _build_schema(id_linea=_LONG, recibido_en=_TIME, linea=_TEXT)
TELEMETRY_DOCUMENTS = _build_schema(
    id_archivo=_LONG, recibido_en=_TIME, contenido=_TEXT
)

RAW_TABLES = {
    "ventas": SALES,
    "clientes": CUSTOMERS,
    "gps_camiones": TELEMETRY,
    "gps_mensajes": TOPIC_RECORDS,
    "ventas_csv": SALES_LINES,
    "clientes_json": CUSTOMER_LINES,
    "gps_xml": TELEMETRY_DOCUMENTS,
}
