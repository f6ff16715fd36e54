"""Split a stream of variable-size items into batches that fit in memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any


def batch_by_size(
    items: Iterable, get_size: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    """Yield ``items`` in order, ending each batch once its size reaches or exceeds ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
