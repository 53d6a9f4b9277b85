"""Write-audit-publish helpers for loading star schema tables into a warehouse."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.columns import union_all
from wardbook.operators.constraints import ConstraintError, validate_constraints
from wardbook.plans.star import StarSource, Star, open_star
from wardbook.schema import FACTS, HOSPITALS, MEASURES, STAR_TABLES, TableSchema
from wardbook.session import map_concurrently
from wardbook.sources.layouts import ARCHIVE, Layout
from wardbook.storage.warehouse import Warehouse

# One in N hospitals has its facts sorted to the start of the file (see measure_by_measure).
_OPENING_ONE_IN = 16


def write_dimension(
    warehouse: Warehouse, table: TableSchema, df: DataFrame
) -> DataFrame:
    """Overwrite an unpartitioned table using its declared schema and return the written data."""
    return warehouse.overwrite(table.name, table.conform(df))


def write_facts(
    warehouse: Warehouse, topic: str, df: DataFrame, table_name: str = FACTS.name
) -> DataFrame:
    """Overwrite one topic partition of the fact table and return the written data."""
    return warehouse.put_part(table_name, topic, measure_by_measure(FACTS.conform(df)))


def measure_by_measure(facts: DataFrame) -> DataFrame:
    """Cluster facts by measure within each file so that reading one measure skips most Parquet pages.

    The order of measures does not matter, and hashes sort much faster than ids with a common prefix.

    Each file starts with all measures for a sample of hospitals. Parquet keeps dictionary encoding only if it saves
    space on the first page, and in a large file a single measure would fill that page with distinct facility ids.
    """
    is_sampled = F.pmod(F.xxhash64("facility_id"), F.lit(_OPENING_ONE_IN)) == 0
    # Use a single numeric sort key so that Spark can use radix sort.
    return facts.sortWithinPartitions(
        F.hash("measure_id") - F.shiftleft(is_sampled.cast("long"), 32)
    )


def insert_missing_rows(
    warehouse: Warehouse, table: TableSchema, df: DataFrame
) -> None:
    """Insert and validate rows whose key is not yet in the dimension table. Missing columns are set to null."""
    existing = warehouse.read(table.name)
    new_rows = union_all(
        [existing.limit(0), df.join(existing, list(table.key), "left_anti")]
    )
    check_changed(
        warehouse,
        table,
        warehouse.upsert(table.name, table.conform(new_rows), table.key),
    )


def write_star(
    warehouse: Warehouse, star: Star, tables: Sequence[TableSchema] = STAR_TABLES
) -> None:
    """Overwrite star schema tables, discarding previously merged changes and their ledgers."""

    def write_table(table: TableSchema) -> None:
        warehouse.withdraw(table.name, *list_ledgers(warehouse, table))
        if table is FACTS:
            map_concurrently(warehouse.spark, write_topic, star.sources)
        else:
            write_dimension(warehouse, table, star.table(table))

    def write_topic(layout: Layout) -> None:
        write_facts(warehouse, layout.topic, star.facts_to_store(layout))

    invalidate_exports(warehouse)
    map_concurrently(warehouse.spark, write_table, tables)


def invalidate_exports(warehouse: Warehouse) -> None:
    """Drop CSV exports and saved reports from the release, as they go stale when the star schema tables change."""
    warehouse.withdraw(
        *[name for name in warehouse.names if name.startswith(("csv/", "reports/"))]
    )


def validate_written_tables(
    warehouse: Warehouse,
    tables: Sequence[TableSchema] = STAR_TABLES,
    topics: Iterable[str] | None = None,
) -> None:
    """Raise ``ConstraintError`` if the written tables violate any constraint.

    Fact keys never overlap across topics, so after a partial rewrite only the rewritten ``topics`` need validation.
    """
    stored_dfs = {
        table.name: warehouse.read(table.name, topics if table is FACTS else None)
        for table in STAR_TABLES
        if table.name in warehouse
    }
    validate_constraints(
        [table for table in tables if table.name in stored_dfs], stored_dfs
    )


def check_changed(
    warehouse: Warehouse, table: TableSchema, changed_rows: DataFrame
) -> None:
    """Like ``validate_written_tables``, but only for merged rows, which supersede earlier rows with the same key."""
    parent_keys = {
        name: warehouse.key_values(name, column)
        for column, name in table.parents.items()
    }
    validate_constraints([table], {table.name: changed_rows, **parent_keys})


def validate_replaced_table(
    warehouse: Warehouse, star: Star, table: TableSchema
) -> None:
    """Validate a table that was just overwritten from ``star``, including foreign keys to and from it.

    Parent keys must exist in the stored tables, or in ``star`` if those are absent. If the other stored tables are
    now inconsistent with it, they come from a different batch and are rebuilt from ``star`` in the same release.
    """
    stored_tables = [t for t in STAR_TABLES if t.name in warehouse]
    table_dfs = (
        {HOSPITALS.name: star.hospital_ids, MEASURES.name: star.measures()}
        if table is FACTS
        else {}
    )
    table_dfs |= {t.name: warehouse.read(t.name) for t in stored_tables}
    try:
        validate_constraints(
            [table, *[t for t in stored_tables if table.name in t.parents.values()]],
            table_dfs,
        )
    except ConstraintError:
        if stored_tables == [table]:
            raise
        write_star(warehouse, star, [t for t in stored_tables if t is not table])
        validate_written_tables(warehouse)


def ensure_warehouse_loaded(
    spark: SparkSession,
    source: StarSource,
    out_dir: str | None,
    tables: Sequence[TableSchema] = STAR_TABLES,
) -> Warehouse:
    """Return the warehouse at ``out_dir``, first loading any missing ``tables`` from ``source``."""
    warehouse = Warehouse(spark, out_dir)
    if FACTS.name in warehouse and list(warehouse.folders(FACTS.name)) == [
        ARCHIVE.topic
    ]:
        raise FileNotFoundError(
            f"{warehouse.root} holds only the archive; rebuild it, then load the archive again."
        )
    if missing := [table for table in tables if table.name not in warehouse]:
        write_star(warehouse, open_star(spark, source), missing)
        validate_written_tables(warehouse, missing)
        warehouse.publish()
    return warehouse


def ledger_name(table: TableSchema, origin: str) -> str:
    """Return the name of the ledger table that tracks changes merged into ``table`` from ``origin``."""
    return f"merged_into/{table.name}/{origin}"


def list_ledgers(warehouse: Warehouse, table: TableSchema) -> list[str]:
    """List a table's merge ledgers, which become invalid when the table is rebuilt."""
    return [name for name in warehouse.names if name.startswith(ledger_name(table, ""))]


def add_to_quarantine(
    warehouse: Warehouse, name: str, df: DataFrame, key: Sequence[str]
) -> None:
    """Append ``df`` to a quarantine table, skipping keys that are already quarantined."""
    name = f"quarantine/{name}"
    if name in warehouse:
        df = df.join(warehouse.read(name), list(key), "left_anti")
    warehouse.upsert(name, df, key)


def publish_tables(
    spark: SparkSession, out_dir: str | None, tables: dict[str, DataFrame]
) -> list[DataFrame]:
    """Overwrite the given result tables in a single release and return the written data."""
    warehouse = Warehouse(spark, out_dir)
    written_dfs = map_concurrently(
        spark, lambda name: warehouse.overwrite(name, tables[name]), tables
    )
    warehouse.publish()
    return written_dfs
