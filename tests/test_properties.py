"""Property tests: random change batches against the one-at-a-time fold, and the
completeness laws, on small generated tables made up for the tests."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import tables
from compare import norm, rows_of_spark
from lotlens.operators import changes as CH
from lotlens.operators.completeness import refresh_completeness, score_completeness
from lotlens.sources import schemas

AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
NAIVE = AS_OF.replace(tzinfo=None)

change = st.fixed_dictionaries(
    {
        "production_id": st.integers(1, 5),
        "op": st.sampled_from(["insert", "update", "delete", "upsert"]),
        "lot_id": st.integers(1, 4),
        "quantity_produced": st.integers(0, 9),
    }
)
stored_ids = st.sets(st.integers(1, 5), max_size=4)


def fold(stored, batch):
    live = {pid: dict(r) for pid, r in stored.items()}
    for c in sorted(batch, key=lambda r: r["seq"]):
        pid = c["production_id"]
        values = {"lot_id": c["lot_id"], "quantity_produced": c["quantity_produced"]}
        if c["op"] == "insert" and pid not in live:
            live[pid] = {**values, "created_at": NAIVE, "updated_at": NAIVE}
        elif c["op"] == "update" and pid in live:
            live[pid] = {**values, "created_at": live[pid]["created_at"], "updated_at": NAIVE}
        elif c["op"] == "delete" and pid in live:
            del live[pid]
    return {pid: (r["lot_id"], r["quantity_produced"], norm(r["created_at"]), norm(r["updated_at"])) for pid, r in live.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=stored_ids, batch=st.lists(change, max_size=8))
def test_random_batches_match_the_fold(spark, ids, batch):
    t0 = dt.datetime(2026, 1, 1)
    production = [{"production_id": i, "lot_id": 1 + i % 4, "quantity_produced": 100 + i} for i in sorted(ids)]
    t = tables(spark, lots=[{"lot_id": k} for k in range(1, 5)], production=production)
    rows = [{**c, "seq": k} for k, c in enumerate(batch)]
    fields = schemas.PRODUCTION_CHANGES.fields
    base = {"production_date": dt.date(2025, 1, 6), "production_line": "Line 1", "shift": "Day", "part_number": "P",
            "units_planned": 1, "downtime_min": 0, "line_issue": False}
    df = spark.createDataFrame(
        [tuple({**base, **r}.get(f.name) for f in fields) for r in rows], schemas.PRODUCTION_CHANGES
    )
    result = CH.apply_production_changes(t, df, AS_OF)
    got = {r.production_id: (r.lot_id, r.quantity_produced, norm(r.created_at), norm(r.updated_at))
           for r in result.records.collect()}
    stored = {p["production_id"]: {"lot_id": p["lot_id"], "quantity_produced": p["quantity_produced"],
                                   "created_at": t0, "updated_at": t0} for p in production}
    assert got == fold(stored, rows)
    rescored = result.completeness(t.with_(completeness=score_completeness(t, AS_OF)), AS_OF)
    full = score_completeness(t.with_(production=result.records), AS_OF)
    assert sorted(rows_of_spark(rescored)) == sorted(rows_of_spark(full))
