"""Poll a store for the status updates of a single load."""

import math
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row

from tripyard.sources.store import Snapshot, Store

GRACE_SECONDS = 10.0

_POLL_INTERVAL_SECONDS = 0.25


def follow_until_terminal(
    store: Store,
    read_events: Callable[[Snapshot], DataFrame],
    first_seq: int,
    grace_seconds: float,
) -> Iterator[Row]:
    """Yield each row of ``read_events`` once, by ``seq``, through the first ``is_terminal`` row.

    Rows can arrive out of order, so a row after a gap in ``seq`` is delayed until the gap is
    filled, for at most ``grace_seconds`` after it was first seen. Existing rows are replayed first,
    so the iterator also terminates for a completed load. No Spark jobs run while waiting: polling
    only checks for the next manifest file.
    """
    emitted_seqs = set()
    deadlines = {}
    next_seq = first_seq
    while True:
        now = time.monotonic()
        snapshot = store.snapshot()
        next_deadline = math.inf
        for row in read_events(snapshot).orderBy("seq").toLocalIterator():
            if row.seq in emitted_seqs:
                continue
            deadline = deadlines.setdefault(row.seq, now + grace_seconds)
            if row.seq <= next_seq or (deadline <= now and next_deadline == math.inf):
                emitted_seqs.add(row.seq)
                next_seq = max(next_seq, row.seq + 1)
                yield row
                if row.is_terminal:
                    return
            elif next_deadline == math.inf:
                next_deadline = deadline
        while store.version() == snapshot.version and time.monotonic() < next_deadline:
            time.sleep(_POLL_INTERVAL_SECONDS)
