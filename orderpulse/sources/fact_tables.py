"""Serving fact tables: keyed tables with declared schemas under one root.

``create_facts`` makes the missing ones (empty) and records each table's key next to its
data. Inserts add only rows whose key is absent, so a load can be rerun or retried
without duplicating facts. One writer per table at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse import schemas as sc
from orderpulse.sources.keyed_table import KeyedTable
from orderpulse.sources.paths import exists


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def fact_table(root: str, table: str) -> KeyedTable:
    schema, key = sc.FACT_TABLES[table]
    return KeyedTable(table_path(root, table), schema, key)


def create_facts(spark: SparkSession, root: str, tables: dict | None = None) -> list[str]:
    """Create the fact tables that do not exist yet; return the names created.

    Existing tables and their rows are left untouched. The key columns of every table are
    recorded in a ``_key`` folder inside it (hidden from readers of the data),
    unless that is there already.
    """
    tables = tables or sc.FACT_TABLES
    created = []
    for name, (schema, key) in tables.items():
        path = table_path(root, name)
        if KeyedTable(path, schema, key).create(spark):
            created.append(name)
        if not exists(spark, f"{path}/_key"):
            recorded = spark.createDataFrame([(name, list(key))], "table string, key array<string>")
            recorded.coalesce(1).write.mode("errorifexists").json(f"{path}/_key")
    return created


def table_key(spark: SparkSession, root: str, table: str) -> list[str]:
    """The key columns recorded for a fact table."""
    return list(spark.read.schema("table string, key array<string>").json(f"{table_path(root, table)}/_key").first()["key"])


def seed_fact_table(spark: SparkSession, root: str, table: str, rows: DataFrame) -> None:
    """Adopt existing facts (say, from an earlier sync) as the table's content,
    typed to the declared schema. Used when a serving layer is moved."""
    target = fact_table(root, table)
    if not target.create(spark):
        raise FileExistsError(target.path)
    target.insert(rows)


def read_fact(spark: SparkSession, root: str, table: str) -> DataFrame:
    return fact_table(root, table).read(spark)


def insert_if_absent(spark: SparkSession, root: str, table: str, winners: DataFrame) -> dict[str, int]:
    """Add the winners whose key the table lacks; nothing is updated.

    ``winners`` holds one row per key (see ``operators.facts.fact_rows``). A retried or
    repeated insert adds nothing. Returns ``attempted`` (winners offered) and ``inserted``.
    """
    target = fact_table(root, table)
    if not target.is_new(spark):
        # A repeated load offers only known keys. That shows in the keys alone, before any whole row is moved.
        keys = target.count_keys(winners)
        if not keys["absent"]:
            return {"attempted": keys["attempted"], "inserted": 0}
    return target.insert(winners)
