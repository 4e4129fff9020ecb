"""Retail business rules."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales channels, customer master segments, and default values for a missing segment or city.
CHANNELS = ("POS", "WEB", "APP", "MARKETPLACE")
SEGMENTS = ("Premium", "Regular", "Nuevo", "Mayorista")
CUSTOMER_DEFAULTS = {"segmento": "Sin segmento", "ciudad": "Sin ciudad"}


def sale_rejection_reason(customer_id: Column, amount: Column) -> Column:
    """Return the rejection reason for a sale, or null if the sale is valid."""
    return (
        F.when(customer_id.isNull(), "no_customer")
        .when(amount.isNull(), "bad_amount")
        .when(amount <= 0, "not_positive")
    )


def is_valid_sale() -> Column:
    """Check whether a parsed sale has a customer ID and a positive amount. Never returns null."""
    return sale_rejection_reason(F.col("id_cliente"), F.col("monto")).isNull()


def expected_amount() -> Column:
    """Compute ``quantity * price * (1 - discount)`` as an exact decimal, then round to cents with ties away from zero.

    Prices and discounts use 18 decimal places, which covers the full precision of a double from 0.01 upwards. Returns
    null for implausibly large inputs: a gross amount of 1e13 or more, or a discount of a million percent.
    """
    # Spark reduces the scale of high-precision decimal products, so scale the price to an integer first.
    scaled_price = F.col("precio_unitario").try_cast("decimal(31,18)") * F.lit(
        Decimal(10**18)
    )
    scaled_gross = F.try_multiply(
        F.col("cantidad").cast("decimal(10,0)"), scaled_price.cast("decimal(31,0)")
    )
    discount_factor = (1 - F.col("descuento").try_cast("decimal(22,18)")).try_cast(
        "decimal(22,18)"
    )
    scaled_amount = F.try_multiply(
        scaled_gross.try_cast("decimal(31,0)"), discount_factor
    )
    return (F.round(scaled_amount, -16) * F.lit(Decimal("1e-18"))).cast("decimal(21,2)")
