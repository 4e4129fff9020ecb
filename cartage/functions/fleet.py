"""Fleet business rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# States reported by trucks.
ACTIVE = "ACTIVO"
DELAYED = "RETRASADO"
MAINTENANCE = "MANTENIMIENTO"

# A truck below this speed raises an alert even if it does not report a delay.
SLOW_KMH = 20.0
# Maximum plausible speed. Anything higher indicates a bad sensor reading or GPS fix.
MAX_SPEED_KMH = 150


def is_alert(state: str = DELAYED, slow_kmh: float = SLOW_KMH) -> Column:
    """Check whether an event shows a truck that is delayed or below the speed threshold. Never returns null."""
    return F.coalesce(
        (F.col("estado") == state) | (F.col("velocidad") < slow_kmh), F.lit(False)
    )
