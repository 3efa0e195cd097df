"""Merge-on-read tables for small streaming upserts."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.store import Store
from tidemark.sources.tables import Table


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table that stores upserts as appended revisions.

    Reads return the latest revision of each key. The table is fully rewritten only once every
    ``compact_every`` updates, so small batches stay cheap regardless of table size.
    """

    name: str
    ddl: str
    keys: tuple[str, ...]
    compact_every: int = 32

    @cached_property
    def revisions(self) -> Table:
        """The backing table, holding all revisions since the last compaction."""
        return Table(self.name, f"{self.ddl}, revision bigint")

    def read(self, store: Store) -> DataFrame:
        """Return the latest row per key. Filters on key columns are pushed down to the scan."""
        df = store.read(self.revisions)
        if len(store.batches(self.revisions)) <= 1:
            return df.drop("revision")
        value_columns = [
            name for name in df.columns if name not in (*self.keys, "revision")
        ]
        return df.groupBy(*self.keys).agg(
            *(F.max_by(name, "revision").alias(name) for name in value_columns)
        )

    def update(self, store: Store, df: DataFrame) -> None:
        """Upsert ``df`` by key, compacting the table when due."""
        with store.transaction():
            revision = len(store.batches(self.revisions))
            store.append(
                self.revisions, df.withColumn("revision", F.lit(revision).cast("long"))
            )
            if revision >= self.compact_every:
                store.replace(
                    self.revisions, self.read(store).selectExpr("*", "0L AS revision")
                )
