"""Raw data profiling: column statistics, type inference, spelling variants and cast failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage import schemas
from cartage.functions.parsing import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_blank,
    is_full_match,
)
from cartage.plans.silver import typed_reading_columns, typed_sale_columns
from cartage.quality.sources import check_sources
from cartage.runtime import materialize
from cartage.sources.deliveries import parse_sales_lines
from cartage.sources.tables import read_table

# Categorical columns used as grouping keys in marts and reports.
_CODE_COLUMNS = {
    "ventas": ["canal", "tienda", "pais"],
    "clientes": ["segmento", "ciudad"],
    "gps_camiones": ["id_camion", "zona", "estado"],
}


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute each column's null, empty and distinct counts, maximum length and most frequent value in one scan."""
    value, weight = F.col("value"), F.col("weight")

    def unpivot_values(
        df: DataFrame, values: list[Column], row_weight: int
    ) -> DataFrame:
        string_values = F.array(*(column.cast("string") for column in values))
        return df.select(
            F.posexplode(string_values).alias("column", "value"),
            F.lit(row_weight).alias("weight"),
        )

    # Add one zero-weight null per column so that an empty table still produces a profile.
    placeholders = unpivot_values(
        rows.sparkSession.range(1, numPartitions=1),
        [F.lit(None)] * len(rows.columns),
        0,
    )
    unpivoted = unpivot_values(rows, [F.col(name) for name in rows.columns], 1).union(
        placeholders
    )
    frequencies = unpivoted.groupBy("column", "value").agg(
        F.sum(weight).alias("weight")
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-weight).alias("rarity"), value))
    )
    profile = frequencies.groupBy("column").agg(
        F.sum(weight).alias("n_rows"),
        F.sum(F.when(value.isNull(), weight).otherwise(0)).alias("n_null"),
        F.sum(F.when(value == "", weight).otherwise(0)).alias("n_empty"),
        F.count(value).alias("n_distinct"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )
    return profile.select(
        F.lit(rows.columns)[F.col("column")].alias("column_name"), *profile.columns[1:]
    )


def infer_delivered_column_types(parsed_lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all untrimmed values, per delivered file and sales column.

    Types that differ between files indicate schema drift. Malformed lines are excluded.
    """

    def infer_type(name: str) -> Column:
        value = F.col(name)
        is_integer = is_full_match(value, INTEGER_PATTERN)
        type_checks = {
            "int": is_integer
            & value.try_cast("bigint").between(-(2**31), 2**31 - 1).eqNullSafe(True),
            "bigint": is_integer & value.try_cast("bigint").isNotNull(),
            "double": is_full_match(value, DECIMAL_PATTERN),
            "date": is_full_match(value, DATE_PATTERN)
            & value.try_cast("date").isNotNull(),
        }
        candidates = (
            F.when(F.bool_and(F.when(value.isNotNull(), check)), dtype)
            for dtype, check in type_checks.items()
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            F.coalesce(*candidates, F.lit("string")).alias("inferred_type"),
        )

    lines_by_file = parsed_lines.where(~F.col("malformed")).groupBy("archivo")
    inferred_types = lines_by_file.agg(
        F.array(*map(infer_type, schemas.SALES.names)).alias("columns")
    )
    return inferred_types.select("archivo", F.inline("columns"))


def find_spelling_variants(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from the most frequent spelling (``usual``) only in case, padding or accents."""
    unpivoted = rows.unpivot([], list(columns), "column_name", "spelling").where(
        ~is_blank(F.col("spelling"))
    )
    normalized = F.regexp_replace(
        F.translate(F.lower(F.trim("spelling")), "áéíóúüñ", "aeiouun"), r"\p{M}", ""
    )
    spelling_counts = unpivoted.groupBy("column_name", "spelling").agg(
        F.count("*").alias("n_rows")
    )
    spellings = materialize(spelling_counts.withColumn("code", normalized))
    most_frequent = F.min(F.struct(-F.col("n_rows"), "spelling"))["spelling"]
    canonical = spellings.groupBy("column_name", "code").agg(
        most_frequent.alias("usual")
    )
    variants = spellings.join(canonical, ["column_name", "code"]).where(
        F.col("spelling") != F.col("usual")
    )
    return variants.select("column_name", "spelling", "usual", "n_rows")


def find_cast_failures(raw: DataFrame, typed_columns: dict[str, Column]) -> DataFrame:
    """Count non-blank strings that ``typed_columns`` cast to null, by column and ``shape``, with an ``example``.

    ``shape`` is a format mask: digit runs become 9 and letter runs become A, so ``31/12/2025`` becomes ``9/9/9``.
    """
    dtypes = dict(raw.dtypes)
    string_columns = [name for name in typed_columns if dtypes[name] == "string"]
    failures = raw.select(
        *(
            F.when(typed_columns[name].isNull(), F.col(name)).alias(name)
            for name in string_columns
        )
    )
    unpivoted = failures.select(
        F.posexplode(F.array(*string_columns)).alias("column", "text")
    ).where(~is_blank(F.col("text")))
    format_mask = F.regexp_replace(
        F.regexp_replace("text", r"\p{L}+", "A"), "[0-9]+", "9"
    )
    return unpivoted.groupBy(
        F.lit(string_columns)[F.col("column")].alias("column_name"),
        format_mask.alias("shape"),
    ).agg(F.count("*").alias("n_rows"), F.min("text").alias("example"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three sources: null, empty and distinct counts, maximum length and top value."""
    return check_sources(
        spark, lambda name: profile_columns(read_table(spark, data_dir, name))
    )


def sales_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every delivered sales file to detect schema drift."""
    return infer_delivered_column_types(
        parse_sales_lines(read_table(spark, data_dir, "ventas_csv"))
    )


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants that split a channel, city or zone across multiple rows in the marts."""
    return check_sources(
        spark,
        lambda name: find_spelling_variants(
            read_table(spark, data_dir, name), _CODE_COLUMNS[name]
        ),
    )


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw numbers and timestamps that fail to parse in silver, by format, so producers know what to fix."""

    def count_cast_failures(name: str) -> DataFrame:
        raw = read_table(spark, data_dir, name)
        return find_cast_failures(
            raw,
            typed_sale_columns(raw) if name == "ventas" else typed_reading_columns(),
        )

    return check_sources(spark, count_cast_failures, ["ventas", "gps_camiones"])
