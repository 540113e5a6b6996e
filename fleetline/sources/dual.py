"""Feed a topic and a table from the same batch of rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def dual_write(batch: DataFrame, to_topic: Callable[[DataFrame], None], to_table: Callable[[DataFrame], None],
               stored: bool = False) -> None:
    """Write ``batch`` to a topic and then to a table, computing it once (never where it is ``stored`` already).

    The two writes are not atomic: a failure between them leaves the rows
    published but not stored, which a reconciliation of the two sides finds.
    Use inside ``foreachBatch`` to apply it to every micro-batch of a stream.
    """
    if not stored:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        to_topic(batch)
        to_table(batch)
    finally:
        if not stored:
            batch.unpersist()
