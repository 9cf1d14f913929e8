"""Allocate transaction ids for live events without colliding with source system ids.

Live ids start above `RESERVED_ABOVE`, far beyond any source sequence, and the allocated ranges
are committed with the facts. The nightly merge rejects staged rows with an id in those ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import get_max_id
from tallyhouse.plans.warehouse import schema
from tallyhouse.sources.store import Load, Snapshot

RESERVED_ABOVE = 2**62

_MIN_FREE_RANGE_SIZE = 2**40


def is_live_id(snapshot: Snapshot) -> Column:
    """Return a predicate that is true if ``transaction_id`` was allocated to a live event."""
    ranges = snapshot.progress.get("posted_ids", {}).get("ranges", [])
    predicates = [
        f"transaction_id BETWEEN {start + 1} AND {end}" for start, end in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


def reserve_ids(load: Load, count: int) -> int:
    """Reserve ``count`` ids above all existing ids, and return the id preceding the new range.

    The fact table is scanned for higher ids only if another job has committed since the last call.
    """
    state = _get_posted_id_state(load)
    ranges = state["ranges"]
    if state.get("version") != load.version - 1:
        start = _max_used_id(load)
        if not ranges or ranges[-1][1] != start:
            ranges.append([start, start])
    last_id = ranges[-1][1]
    ranges[-1][1] += count
    state["version"] = load.version
    return last_id


def skip_pending_ids(load: Load, pending: DataFrame) -> None:
    """Advance the next live id to avoid collisions with ``pending`` rows not yet merged."""
    initial_start = start = _max_used_id(load)
    while True:
        in_range = F.col("transaction_id").between(
            start + 1, min(start + _MIN_FREE_RANGE_SIZE, 2**63 - 1)
        )
        if not (
            max_conflicting_id := get_max_id(pending.where(in_range), "transaction_id")
        ):
            break
        start = max_conflicting_id
    if start != initial_start:
        _get_posted_id_state(load).update(floor=start, version=None)


def _get_posted_id_state(load: Load) -> dict:
    return load.progress.setdefault("posted_ids", {"ranges": []})


def _max_used_id(load: Load) -> int:
    """Return the max id, at least ``floor``. Filter pushdown skips files with only regular ids."""
    floor = _get_posted_id_state(load).get("floor", RESERVED_ABOVE)
    facts = load.read(schema.with_storage_layout(schema.TRANSACTIONS))
    return max(
        get_max_id(facts.where(F.col("transaction_id") > floor), "transaction_id"),
        floor,
    )
