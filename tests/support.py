"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.session import GROUP_ROWS_SETTING
from tidemark.sources.tables import (
    AUTHORITIES,
    CATALOG,
    ENTITIES,
    ENTITY_KEYS,
    ERRORS,
    Table,
)

START_TIME = datetime(2024, 5, 1)
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    GROUP_ROWS_SETTING: "5",
}


def at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def create_arrow_table(table_or_ddl: Table | str, data) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted columns with nulls."""
    schema = to_arrow_schema(
        StructType.fromDDL(getattr(table_or_ddl, "ddl", table_or_ddl))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in data
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, table_or_ddl: Table | str, data) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_or_ddl, data),
        getattr(table_or_ddl, "ddl", table_or_ddl),
    )


def append(store, table: Table, data) -> None:
    store.append(table, create_df(store.spark, table, data).coalesce(1))


def append_rows(store, table: Table, data) -> None:
    """Append rows to a stored table. The initial load adopts a Parquet file to avoid a Spark job."""
    if not store.is_blank(table):
        return append(store, table, data)
    folder = Path(store.root).parent
    pq.write_table(create_arrow_table(table, data), table.path_in(folder))
    store.adopt(folder, table)


def collect_dicts(source: DataFrame | str, table: Table | None = None) -> list[dict]:
    """Collect a DataFrame, or a table in an input folder, as a list of dicts."""
    return (
        pq.read_table(table.path_in(source)) if table else source.toArrow()
    ).to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(
        zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    )


def sort_rows(records) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def error_counts(store) -> Counter:
    return Counter(
        error_number for (error_number,) in rows(store.read(ERRORS), "error_number")
    )


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a folder and return column names and rows."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    def count_rounded_rows(records) -> Counter:
        return Counter(
            tuple(round(v, 7) if isinstance(v, float) else v for v in r)
            for r in records
        )

    columns, expected = run_sql(folder, sql)
    assert df.columns == columns
    actual_counts = count_rounded_rows(rows(df))
    expected_counts = count_rounded_rows(expected)
    assert (
        list(actual_counts - expected_counts),
        list(expected_counts - actual_counts),
    ) == ([], [])


def explain_plan(df: DataFrame) -> str:
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def key(row_id) -> str:
    return f'{{"id":"{row_id}"}}'


def make_journal_row(
    row_id, version, operation="U", *, entity=1, context=None, hour=0, landed=None
) -> dict:
    """Build a journal row keyed by ``row_id``, committed ``hour`` hours after ``START_TIME``."""
    return {
        "entity_id": entity,
        "row_key": None if row_id is None else key(row_id),
        "version": version,
        "operation": operation,
        "context": context,
        "commit_ts": at(hour),
        "landed_ts": at(hour if landed is None else landed),
    }


def make_manifest(*columns: str) -> str:
    columns_xml = "".join(f"<column_name>{name}</column_name>" for name in columns)
    return f"<entities><entity><primary_keys>{columns_xml}</primary_keys></entity></entities>"


def make_envelope(envelope_id: int) -> tuple:
    """Build an envelope row with a single change whose version equals ``envelope_id``."""
    change = f'<change version="{envelope_id}" operation="U"><id>1</id></change>'
    header = (
        f"<processed>{START_TIME.isoformat()}</processed><change_count>1</change_count>"
    )
    content = f"{header}<all_changes>{change}</all_changes>"
    return (
        envelope_id,
        1,
        START_TIME,
        f'<entity_changes entity="S.T1">{content}</entity_changes>',
    )


def register_tables(store, *entity_ids: int) -> None:
    """Register one authority with 48-hour retention and its active, keyed and tracked entities."""
    append_rows(store, AUTHORITIES, [(1, "Depot", "depot", ".", None, None, 48, True)])
    append_rows(store, ENTITIES, [(n, 1, "S", f"T{n}", True, 0) for n in entity_ids])
    append_rows(store, ENTITY_KEYS, [(n, n, "id") for n in entity_ids])
    append_rows(
        store,
        CATALOG,
        [
            (".", "Depot", n, "s", f"t{n}", True, make_manifest("id"))
            for n in entity_ids
        ],
    )


def fail_on_write(monkeypatch, store, table: Table) -> None:
    """Make every append to ``table`` fail, simulating a job crash at that point."""
    original_append = type(store).append

    def failing_append(self, target_table, df):
        if target_table.name == table.name:
            raise OSError("No space left on device")
        return original_append(self, target_table, df)

    monkeypatch.setattr(type(store), "append", failing_append)
