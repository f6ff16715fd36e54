"""Split texts into numbered blocks, for operators that index a block once and query it later.

Each block's part of the index is stored under its block ID. Corpus-wide totals are then joined to
its narrow keys and regrouped by block ID, so no table that grows with the corpus is broadcast and
no group is larger than a block.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from notecast.llm.kernels.arrays import flatten_bytes, slices_by_size
from notecast.llm.kernels.bitmaps import ROW_BITS

BLOCK_BYTES = 8 << 20
MAX_BLOCK_ROWS = 1 << ROW_BITS


def iter_numbered_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(block_id, rows)`` pairs with up to ``block_bytes`` of ``text`` plus at most one row.

    Block IDs are unique across tasks. Materialize the result before reusing it.
    """
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        sizes = np.diff(flatten_bytes(batch["text"])[1])
        for row_slice in slices_by_size(
            np.maximum(sizes, -(-block_bytes // MAX_BLOCK_ROWS)), block_bytes
        ):
            yield next(block_ids), batch[row_slice]


def build_block_batch(schema: pa.Schema, block: int, **columns) -> pa.RecordBatch:
    """Build a batch for ``block`` in a schema with several row types; omitted columns are null."""
    num_rows = len(next(iter(columns.values())))
    columns["block"] = np.full(num_rows, block)
    arrays = [
        pa.array(columns.get(f.name, pa.nulls(num_rows))).cast(f.type) for f in schema
    ]
    return pa.record_batch(arrays, schema)
