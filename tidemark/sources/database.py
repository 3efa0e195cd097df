"""Read live source databases with built-in change tracking through Spark's JDBC source.

Queries are written in Transact-SQL. The JDBC driver JAR must be on Spark's classpath.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.row_keys import encode_key

_TRACKED_KEYS_SQL = """
SELECT SCHEMA_NAME(o.schema_id) AS schema_name, o.name, t.min_valid_version,
    CHANGE_TRACKING_CURRENT_VERSION() AS current_version,
    CAST(k.key_ordinal AS int) AS ordinal, COL_NAME(k.object_id, k.column_id) AS column_name
FROM sys.change_tracking_tables t
JOIN sys.objects o ON o.object_id = t.object_id
JOIN sys.key_constraints c ON c.parent_object_id = t.object_id AND c.type = 'PK'
JOIN sys.index_columns k ON k.object_id = t.object_id AND k.index_id = c.unique_index_id
WHERE k.key_ordinal > 0"""


@dataclass(frozen=True)
class SourceDatabase:
    """A connection to one database. ``options``, such as credentials, go to the JDBC reader."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def query(self, statement: str, **options) -> DataFrame:
        """Return the result of a SQL query as a DataFrame that executors fetch lazily."""
        reader = self.spark.read.format("jdbc").options(**self.options, **options)
        return reader.options(url=self.url, dbtable=f"({statement}) AS result").load()

    def tracked_tables(self) -> DataFrame:
        """List tracked tables with ordered ``keys``, ``min_valid_version`` and ``current_version``."""
        sorted_keys = F.sort_array(F.collect_list(F.struct("ordinal", "column_name")))
        return (
            self.query(_TRACKED_KEYS_SQL)
            .groupBy("schema_name", "name")
            .agg(
                sorted_keys["column_name"].alias("keys"),
                F.max("min_valid_version").alias("min_valid_version"),
                F.min("current_version").alias("current_version"),
            )
        )

    def changes(
        self, schema: str, table: str, keys: Sequence[str], since: int, until: int
    ) -> DataFrame:
        """Read a table's net changes for ``since < version <= until``, with encoded keys.

        The version range is partitioned across the connections. A key that changes again during the
        read gets a version above ``until`` and is picked up by the next extraction.
        """
        statement = (
            "SELECT SYS_CHANGE_VERSION, SYS_CHANGE_OPERATION, SYS_CHANGE_CONTEXT, "
            f"{', '.join(map(_quote_identifier, keys))} "
            f"FROM CHANGETABLE(CHANGES {_quote_identifier(schema)}.{_quote_identifier(table)}, {int(since)}) AS c "
            f"WHERE SYS_CHANGE_VERSION <= {int(until)}"
        )
        df = self.query(
            statement,
            partitionColumn="SYS_CHANGE_VERSION",
            lowerBound=since,
            upperBound=max(since, until),
            numPartitions=self.connections,
        )
        return df.select(
            encode_key(df.schema, keys).alias("row_key"),
            F.col("SYS_CHANGE_VERSION").alias("version"),
            F.col("SYS_CHANGE_OPERATION").alias("operation"),
            F.col("SYS_CHANGE_CONTEXT").alias("context"),
        )


def _quote_identifier(name: str) -> str:
    return "[" + name.replace("]", "]]") + "]"
