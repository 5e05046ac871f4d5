"""The five source exports, read by column name into declared types.

Exports arrive as headered CSV files or as Parquet copies. Either way columns are
picked by name (never by position), extra columns are ignored, and values that
cannot be typed become NULL instead of failing the job; the number of such
values is reported per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from orderpulse import schemas as sc
from orderpulse.functions.columns import non_empty
from orderpulse.functions.times import parse_time_text

# Logical export name -> the file (table) name the exports are delivered under.
EXPORT_FILES = {
    "orders": "shop_orders",
    "order_items": "order_items",
    "customers": "shoppers",
    "products": "products",
    "reviews": "order_reviews",
}


@dataclass(frozen=True)
class Exports:
    """The five typed source tables of one load."""

    orders: DataFrame
    order_items: DataFrame
    customers: DataFrame
    products: DataFrame
    reviews: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "orders": self.orders,
            "order_items": self.order_items,
            "customers": self.customers,
            "products": self.products,
            "reviews": self.reviews,
        }


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``{folder}/{name}.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def _typed(source: Column, source_type, target_type) -> tuple[Column, Column | None]:
    """The typed column and, for text that gets typed, a flag for values lost."""
    if isinstance(target_type, TimestampNTZType):
        if isinstance(source_type, StringType):
            typed = parse_time_text(source)
            return typed, non_empty(source) & typed.isNull()
        if isinstance(source_type, TimestampNTZType):
            return source, None
        return source.try_cast("timestamp_ntz"), None
    if source_type == target_type:
        return source, None
    if isinstance(source_type, StringType):
        typed = source.try_cast(target_type)
        return typed, non_empty(source) & typed.isNull()
    return source.try_cast(target_type), None


def conform(df: DataFrame, schema: StructType) -> tuple[DataFrame, Column]:
    """Select the declared columns by name and type them.

    Returns the typed DataFrame with a ``_bad_values`` column counting the
    non-empty texts of each row that could not be typed. Declared columns the
    source lacks are NULL.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols, bad = [], []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        typed, lost = _typed(F.col(field.name), present[field.name], field.dataType)
        cols.append(typed.alias(field.name))
        if lost is not None:
            bad.append(F.when(lost, 1).otherwise(0))
    bad_count = sum(bad[1:], bad[0]) if bad else F.lit(0)
    return df.select(*cols, bad_count.alias("_bad_values")), F.col("_bad_values")


def read_exports(spark: SparkSession, folder: str) -> Exports:
    """The five exports from Parquet copies in ``folder``, in declared types."""
    typed = {}
    for name, file in EXPORT_FILES.items():
        df, _ = conform(read_table(spark, folder, file), sc.EXPORT_SCHEMAS[name])
        typed[name] = df.drop("_bad_values")
    return Exports(**typed)


# Stands for quoted empty text while CSV is parsed; Spark would take it for NULL.
_EMPTY = "\x00"


def read_export_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One headered CSV export as text columns, keeping quoted line breaks in a row.

    A field without text is NULL and a quoted one without text is empty. Only the
    reviews carry free text with line breaks, and multi-line CSV cannot be split
    across tasks, so the other exports are read line by line.
    """
    multiline = name == "reviews"
    parsed = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("quote", '"')
        .option("emptyValue", _EMPTY)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return parsed.select(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) for c in parsed.columns])


def read_exports_csv(spark: SparkSession, paths: dict[str, str]) -> Exports:
    """The five exports from CSV files (logical name -> path), in declared types."""
    typed = {}
    for name, schema in sc.EXPORT_SCHEMAS.items():
        df, _ = conform(read_export_csv(spark, paths[name], name), schema)
        typed[name] = df.drop("_bad_values")
    return Exports(**typed)


def load_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows and untypeable values per export: ``table_name, rows, bad_values``.

    ``raw`` maps the logical export names to the tables as read (text or typed).
    """
    parts = []
    for name, df in raw.items():
        typed, bad = conform(df, sc.EXPORT_SCHEMAS[name])
        parts.append(
            typed.agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("bad_values"),
            ).select(F.lit(name).alias("table_name"), "rows", "bad_values")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
