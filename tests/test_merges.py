"""Merging landed files into stored tables equals recomputing from scratch."""

import tempfile

from table_rows import rows_of
from swarmlens.operators.drones import drone_summary
from swarmlens.operators.enrich import enrich
from swarmlens.plans import batch, storage
from swarmlens.plans.enriched_store import EnrichedStore
from swarmlens.schema import EVENT_COLUMNS
from swarmlens.sources import landed, tables


def test_enriched_refresh_equals_rebuild_and_is_idempotent(spark, sf001):
    events = tables.events(spark, sf001)
    files = tables.landed_files(spark, sf001)
    root = tempfile.mkdtemp(prefix="refresh-")
    merged = batch.refresh_enriched(spark, events, files, root)
    rebuilt = enrich(events.unionByName(landed.parse_landed(files).select(*EVENT_COLUMNS)))
    assert rows_of(merged.collect()) == rows_of(rebuilt.collect())
    again = batch.refresh_enriched(spark, events, files, root)
    assert again.count() == rebuilt.count()


def test_summary_upsert_equals_recomputation_and_is_idempotent(spark, sf001):
    events = tables.events(spark, sf001)
    files = tables.landed_files(spark, sf001)
    root = tempfile.mkdtemp(prefix="upsert-")
    first_half = files.where("modification_time < '2026-03-06'")
    batch.upsert_drone_summary(spark, events, first_half, root)
    upserted = batch.upsert_drone_summary(spark, events, files, root)
    full = drone_summary(events.unionByName(landed.parse_landed(files).select(*EVENT_COLUMNS)))
    assert rows_of(upserted.collect()) == rows_of(full.collect())
    again = batch.upsert_drone_summary(spark, events, files, root)
    assert rows_of(again.collect()) == rows_of(full.collect())


def test_refresh_extends_the_table_that_a_rebuild_replaces(spark, sf001, tmp_path):
    events = tables.events(spark, sf001).where("drone_id < 3")
    files = tables.landed_files(spark, sf001).orderBy("path").limit(2)
    n_new = landed.parse_landed(files).count()
    built = batch.store_enriched(spark, events, str(tmp_path))
    assert rows_of(built.collect()) == rows_of(enrich(events).collect())
    assert batch.refresh_enriched(spark, events, files, str(tmp_path)).count() == events.count() + n_new
    assert built.count() == events.count()  # a table read earlier stays as it was
    assert batch.store_enriched(spark, events, str(tmp_path)).count() == events.count()
    assert batch.refresh_enriched(spark, events, files, str(tmp_path)).count() == events.count() + n_new


def test_many_merges_leave_few_parts(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "PARTS_PER_LEVEL", 2)
    events = tables.events(spark, sf001).select(*EVENT_COLUMNS).where("drone_id is not null")
    store = EnrichedStore(spark, str(tmp_path))
    for part in range(8):
        store.append(events.where(f"pmod(drone_id, 8) = {part}"))
    # The first part stays; the seven after it are one part each of levels 2, 1 and 0.
    parts = store.read_state("parts").collect()
    assert sorted(p.level for p in parts) == [-1, 0, 1, 2]
    assert rows_of(store.read().collect()) == rows_of(enrich(events).collect())
