"""Id index for existence checks whose cost scales with the number of ids queried, not the table size.

Posts and comments are partitioned by day, so looking up an id requires a full table scan. The index stores only the
ids, sorted and partitioned by id range. A lookup prunes to the relevant ranges and, within each one, reads only the
Parquet pages between the minimum and maximum queried id.

The index doesn't store row locations, so it remains valid after relabelling, refetching and compaction.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from crowdtape.schemas import STRING, Table, partition_by_id_range, columns
from crowdtape.sources.store import Transaction


@dataclass(frozen=True)
class IdIndex:
    """Index of the ids in the stored table `indexed`. Call `catch_up` first in every transaction that uses it."""

    indexed: Table

    @property
    def table(self) -> Table:
        """The table that stores the index."""
        return Table(
            f"{self.indexed.name}_ids",
            columns(id=STRING),
            ("id",),
            partition_by_id_range("id"),
        )

    def catch_up(self, txn: Transaction) -> DataFrame:
        """Index the ids that other jobs have added since the last call, and return them.

        Data is only read if a job may have added rows, and only from the directories that job wrote.
        A full scan happens only on the first call and after the table is replaced, the only way an id can be removed.
        """
        last_synced_version = txn.progress.get(self.table.name, 0)
        txn.progress[self.table.name] = txn.version
        if txn.replaced_in(self.indexed) > last_synced_version:
            return txn.replace(self.table, txn.read(self.indexed).select("id"))
        if txn.grown_in(self.indexed) > last_synced_version:
            return txn.append_missing(
                self.table,
                txn.added_since(last_synced_version, self.indexed)
                .select("id")
                .distinct(),
            )
        return txn.read(self.table, partitions=[])

    def matching(self, txn: Transaction, ids_df: DataFrame) -> DataFrame:
        """Return the `id` values from `ids_df` that exist in the table."""
        return txn.matching(self.table, ids_df)

    def missing(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Return the rows whose `id` is not in the table."""
        return txn.missing(self.table, df)

    def append(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Append new rows (see `missing`) to the table and their ids to the index, and return the written rows."""
        written_df = txn.append(self.indexed, df)
        txn.append(self.table, written_df.select("id"))
        return written_df
