"""Shared streaming utilities: exactly-once micro-batches, deduplication, and running totals."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdtape.schemas import Table
from crowdtape.session import SHUFFLE_PARTITIONS, preferring, get_shuffle_partitions
from crowdtape.sources.store import Store, Transaction

# Late records are always accepted, so there is no watermark to evict state. Keep it on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Sentinel that sorts records with a null `retrieved_utc` last.
_MAX_LONG = 2**63 - 1


def start(
    query_name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store in one transaction, exactly once.

    The batch ID is committed with the batch's changes, so a batch that Spark replays after a restart is
    detected. The query's checkpoint is kept in the store. Without a `trigger_interval`, such as
    "1 minute", the query processes the available data and stops.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.snapshot().progress.get(query_name, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"the checkpoint of {query_name} is at batch {batch_id}, but its store is at {last_batch_id}"
            )
        if batch_id == last_batch_id:
            # Already committed, but the batch must still be consumed to update the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction() as txn:
            process_batch(txn, batch_df)
            txn.progress[query_name] = batch_id

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with preferring(
        store.spark,
        {
            **_ROCKSDB_STATE_CONF,
            SHUFFLE_PARTITIONS: get_shuffle_partitions(store.spark),
        },
    ):
        return writer.start(checkpointLocation=f"{store.root}/_streams/{query_name}")


def with_running_counts(
    stream_df: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the stream's rows plus one row per key in each batch, holding the key's running count in `tally`.

    This identifies new keys while storing only keys and counts in the state. Spark's built-in deduplication
    would keep an arbitrary row per key instead of the earliest, and send all duplicates of a hot key to one task.
    """
    return stream_df.unionByName(
        stream_df.groupBy(*keys).agg(F.count("*").alias("tally")),
        allowMissingColumns=True,
    )


def is_new_key() -> Column:
    """Return an aggregate over a `with_running_counts` batch that is true if no earlier batch contained the key."""
    return (F.max("tally") == F.count_if(F.isnull("tally"))).alias("is_new")


def get_first_seen_records(
    batch_df: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Deduplicate a `with_running_counts` batch of raw records, keeping the earliest retrieved record per new key.

    Materialize the result before joining it: plans built directly on a micro-batch run without adaptive query
    execution, which is needed to split skewed joins.
    """
    value_columns = [name for name in batch_df.columns if name not in (*keys, "tally")]
    retrieval_order = F.when(
        F.isnull("tally"), F.coalesce("retrieved_utc", F.lit(_MAX_LONG))
    )
    earliest_df = batch_df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_columns), retrieval_order).alias("record"),
        is_new_key(),
    )
    return earliest_df.filter(F.col("is_new")).select(*keys, "record.*")


def upsert_running_totals(
    txn: Transaction, table: Table, *increments: DataFrame, **aggregations: Column
) -> None:
    """Upsert `increments`, each with the key and a subset of the columns, into a table of running totals.

    `aggregations` maps each output column to the aggregate that combines a key's existing row with its new rows.
    """
    updates_df = txn.scratch.save(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), increments)
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]

    def merge_totals(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df, allowMissingColumns=True)
            .groupBy(*table.key)
            .agg(*agg_exprs)
        )

    txn.merge(table, updates_df, merge_totals)
