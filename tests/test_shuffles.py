"""Test that silver sales are written without a shuffle."""

from cartage.plans import silver
from tests.support import parse_utc, create_df


def test_writing_sales_partitioned_by_month_does_not_shuffle(spark, lake, written):
    table = silver.sales_table(lake)
    table.replace(
        create_df(
            spark,
            "fecha date",
            [(parse_utc(day).date(),) for day in ("2026-01-05", "2026-02-05")],
        )
    )
    (plan,) = written("/_ventas_enriquecidas/")
    assert "Exchange" not in plan
    assert table.partitions() == {"2026-01", "2026-02"}
