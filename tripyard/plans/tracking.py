"""Keep the status event history and the ledger in sync."""

from pyspark.sql import DataFrame

from tripyard.operators.ledger import apply_events
from tripyard.operators.runs import EVENT_KEY
from tripyard.plans.warehouse import LEDGER, STATUS_EVENTS, Warehouse
from tripyard.scaling.lookup import Lookup
from tripyard.sources.scratch import materialize, scratch_scope
from tripyard.sources.store import Transaction


def import_ledger(warehouse: Warehouse, entries: DataFrame) -> None:
    """Upsert complete ledger entries, such as those migrated from a legacy system."""
    with warehouse.store.change() as txn:
        txn.delete(LEDGER, Lookup(entries.select("id"), ["id"]))
        txn.append(LEDGER, entries)


def record_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Store status events and update the ledger entries of their loads.

    Handles duplicate and out-of-order events, both within and across calls.
    """
    with scratch_scope(warehouse.spark), warehouse.store.change() as txn:
        store_events(txn, events)


def store_events(txn: Transaction, events: DataFrame) -> None:
    """Perform :func:`record_events` within an existing transaction."""
    events = events.to(STATUS_EVENTS.schema)
    entries, existing_events = _pop_existing_loads(txn, events)
    txn.append(
        STATUS_EVENTS, events.distinct().join(existing_events, EVENT_KEY, "left_anti")
    )
    # Replay existing events so that a late-arriving event cannot overwrite newer state.
    txn.append(LEDGER, apply_events(entries, existing_events.unionByName(events)))
    txn.consolidate(STATUS_EVENTS)
    txn.consolidate(LEDGER)


def _pop_existing_loads(
    txn: Transaction, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the loads in ``events`` from the ledger; return their entries and stored events."""
    entries = txn.read(LEDGER, [])
    existing_events = txn.read(STATUS_EVENTS, [])
    if not txn.parts(LEDGER):
        return entries, existing_events
    load_ids = Lookup(
        materialize(events.selectExpr("ingestion_id AS id").distinct()), ["id"]
    )
    if affected_parts := txn.parts_with(LEDGER, load_ids):
        entries = txn.delete(LEDGER, load_ids, affected_parts)
        history = txn.read(STATUS_EVENTS).selectExpr("*", "ingestion_id AS id")
        existing_events = load_ids.join(history, "left_semi").drop("id")
    return entries, existing_events
