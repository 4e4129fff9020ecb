"""Sales audits: internal consistency, and reconciliation with the customer master and the delivered files."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.exact import as_decimal, total
from cartage.functions.retail import expected_amount, is_valid_sale
from cartage.operators.frames import with_computed_once
from cartage.plans.merges import get_latest_sale_changes, sales_line_reject_reason
from cartage.plans.silver import silver_sales_clean
from cartage.runtime import materialize
from cartage.sources.deliveries import parse_sales_lines
from cartage.sources.tables import read_table

_ONE_CENT = Decimal("0.01")


def miscalculated_sales(sales: DataFrame) -> DataFrame:
    """Return the sales whose amount differs from ``quantity * price * (1 - discount)`` by more than one cent."""
    amount = F.col("monto")
    discount = F.col("descuento")
    gross = F.col("cantidad") * F.col("precio_unitario")
    estimate = gross * (1 - discount)
    # Decimal arithmetic is slow, so first use doubles to filter out whole-cent amounts that are safely within tolerance.
    error_bound = 1e-12 * F.abs(gross) * (1 + F.abs(discount))
    passes_precheck = (F.abs(amount - estimate) + error_bound < 0.01) & (
        F.rint(amount * 100) / 100 == amount
    )
    candidates = sales.where(estimate.isNotNull() & ~passes_precheck)
    expected = F.col("expected")
    difference = as_decimal("monto") - expected.try_cast("decimal(21,2)")
    is_mismatch = F.coalesce(F.abs(difference) > _ONE_CENT, amount != estimate)
    return (
        with_computed_once(candidates, "expected", expected_amount())
        .where(is_mismatch)
        .select(
            "id_venta",
            "tienda",
            "monto",
            F.coalesce(expected.cast("double"), estimate).alias("expected"),
            F.coalesce(difference.cast("double"), amount - estimate).alias(
                "difference"
            ),
        )
    )


def find_unmatched_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return buyers missing from the customer master, and customers with no sales."""
    buyers = sales.groupBy("id_cliente").agg(
        F.count("*").alias("n_sales"),
        total("monto").alias("revenue"),
        F.min("fecha").alias("first_date"),
        F.max("fecha").alias("last_date"),
    )
    master_ids = (
        customers.select("id_cliente")
        .dropna()
        .distinct()
        .withColumn("known", F.lit(True))
    )
    status = F.when(F.col("known").isNull(), "not_in_master").when(
        F.col("n_sales").isNull(), "no_sales"
    )
    joined = buyers.join(master_ids, "id_cliente", "full").select(
        "id_cliente", status.alias("status"), *buyers.columns[1:]
    )
    return joined.where(F.col("status").isNotNull()).fillna(0, ["n_sales", "revenue"])


def summarize_delivery_outcomes(parsed_lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Count each delivered file's lines by outcome, as if all files were merged into ``sales``.

    A line is quarantined, inserts, corrects or cancels a sale, or is a no-op (``idle``) because a newer line
    supersedes it or it cancels a sale that does not exist.
    """
    lines = materialize(parsed_lines)
    stored_ids = sales.select("id_venta", F.lit(True).alias("stored"))
    is_stored = F.col("stored").isNotNull()
    effect = F.when(is_valid_sale() & is_stored, "corrected").when(
        is_valid_sale(), "inserted"
    )
    latest_changes = get_latest_sale_changes(lines).join(stored_ids, "id_venta", "left")
    effects = latest_changes.select(
        "id_linea", effect.when(is_stored, "cancelled").alias("effect")
    )
    outcome = F.when(
        sales_line_reject_reason(lines).isNotNull(), "quarantined"
    ).otherwise(F.coalesce("effect", F.lit("idle")))
    lines_by_file = (
        lines.join(effects, "id_linea", "left")
        .withColumn("outcome", outcome)
        .groupBy("archivo")
    )
    outcomes = ["quarantined", "inserted", "corrected", "cancelled", "idle"]
    return lines_by_file.agg(
        F.count("*").alias("n_lines"),
        *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes)
    )


def sales_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sales whose amount is inconsistent with their quantity, price and discount."""
    return miscalculated_sales(silver_sales_clean(spark, data_dir))


def unmatched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales with the customer master to find unknown buyers and customers with no sales."""
    return find_unmatched_customers(
        silver_sales_clean(spark, data_dir), read_table(spark, data_dir, "clientes")
    )


def sales_delivery_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and report how many sales each delivered file would insert, correct and cancel."""
    lines = parse_sales_lines(read_table(spark, data_dir, "ventas_csv"))
    return summarize_delivery_outcomes(lines, silver_sales_clean(spark, data_dir))
