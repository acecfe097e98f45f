"""Running a streaming query over what has arrived, then stopping.

Progress lives in the checkpoint folder, so calling again after a stop (or a
crash) resumes from the last committed batch. Each result table is written
with ``replace_table`` from ``foreachBatch``; a replayed batch writes the same
rows again under a new version, so readers always see a complete result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from commitlens.session import new_run_id
from commitlens.sources.store import replace_table


def versioned_writer(table_root: str,
                     transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's result as a new table version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        replace_table(rows, table_root, f"{batch_id + 1:012d}-{new_run_id()}")
    return write


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                  output_mode: str = "complete", name: str | None = None) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
