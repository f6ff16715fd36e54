"""Stream deduplication with no limit on the lateness or number of duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per value of ``key`` over the lifetime of the stream.

    Spark's stateful deduplication shuffles every duplicate of a key to the same task. Deduplicating
    within each Arrow batch first prevents a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch[key].dictionary_encode("encode").indices.to_numpy()
            yield batch.take(np.unique(codes, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
