"""Run requests concurrently across hosts and sequentially within each host."""

from collections import deque
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from queue import SimpleQueue
from typing import Any

# Maximum number of buffered jobs. Buffering lets other lanes make progress while one is slow.
BACKLOG = 50_000


def run_in_lanes(
    jobs: Iterable[tuple[Hashable, Any]], process_job: Callable[[Any], Any], width: int
) -> Iterator[Any]:
    """Yield ``process_job(job)`` for each ``(lane, job)`` pair, in completion order.

    Jobs in the same lane run sequentially in input order, and up to ``width`` lanes run
    concurrently. At most ``width`` results and ``BACKLOG`` jobs are buffered at any time.
    """
    lane_queues: dict[Hashable, deque] = {}
    completed = SimpleQueue()

    def submit_next(lane: Hashable) -> None:
        future = pool.submit(process_job, lane_queues[lane].popleft())
        # Closing over the future would create a reference cycle, retaining its result until GC.
        future.add_done_callback(lambda done_future: completed.put((lane, done_future)))

    def wait_for_result() -> Any:
        lane, future = completed.get()
        if lane_queues[lane]:
            submit_next(lane)
        else:
            del lane_queues[lane]
        return future.result()

    with ThreadPoolExecutor(width) as pool:
        pending_count = 0
        for lane, job in jobs:
            is_idle = lane not in lane_queues
            lane_queues.setdefault(lane, deque()).append(job)
            if is_idle:
                submit_next(lane)
            pending_count += 1
            while pending_count >= BACKLOG or len(lane_queues) >= width:
                yield wait_for_result()
                pending_count -= 1
        while lane_queues:
            yield wait_for_result()
