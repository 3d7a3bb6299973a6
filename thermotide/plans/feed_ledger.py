"""Track the feed updates applied to a table so that late-arriving updates are never missed."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from thermotide.checkpoints import materialise
from thermotide.datasets import UPDATE_ID, field_with_comment
from thermotide.operators.changes import split_by_arrival_time
from thermotide.operators.joins import disable_broadcast
from thermotide.sources.stores import Warehouse
from thermotide.sources.tables import PartitionLayout, Table

# Progress key under which a table records how many ledger batches have been applied.
APPLIED_BATCHES = "applied_batches"

LEDGER_SCHEMA = StructType(
    [UPDATE_ID, field_with_comment("batch_no", LongType(), "Counts batches from 0")]
)


def unapplied_batches(
    warehouse: Warehouse, target: Table, feed_df: DataFrame, count: int
) -> Iterator[DataFrame]:
    """Yield updates not yet applied to ``target``, in at most ``count`` batches in arrival order.

    Delivery is at-least-once: a batch is committed only when the caller requests the next, so an
    interrupted batch is replayed. Overwriting the whole target resets its progress.
    """
    layout = PartitionLayout("batch", F.col("batch_no"))
    ledger = warehouse.table(f"{target.name}_applied_updates", LEDGER_SCHEMA, layout)
    num_applied = target.progress(APPLIED_BATCHES) or 0
    if num_applied:
        applied_df = disable_broadcast(ledger.read(range(num_applied)))
        feed_df = materialise(feed_df.join(applied_df, "update_id", "left_anti"))
    for batch_no, batch_df in enumerate(
        split_by_arrival_time(feed_df, count), num_applied
    ):
        yield batch_df
        ledger.replace_partitions(
            batch_df.withColumn("batch_no", F.lit(batch_no)), [batch_no]
        )
        target.record({APPLIED_BATCHES: batch_no + 1})
