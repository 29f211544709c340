"""Insert-once stream ingestion against a plain-Python reading of the same rules.

Every message, id and customer below is made up for the test, including the
deliberately broken JSON values.
"""

import datetime as dt
import json
import os
import re
import tempfile

import pytest

from builders import customers, interactions, products, purchases, tickets
from ebbtide.sources.schemas import PURCHASES, STREAM_MESSAGES, TOPIC_TABLES
from ebbtide.sources.store import BaseStore, load_raw_tables, seed_if_empty
from ebbtide.sources.tables import Tables
from ebbtide.streaming.activity import CustomerActivity
from ebbtide.streaming.ingest import Ingestor, TopicSpec, decode

BASE = dt.datetime(2026, 6, 30, 12)


def _order(oid, cid, amount=10.0, **extra):
    body = {"order_id": oid, "customer_id": cid, "order_date": "2026-06-30T10:00:00", "product_id": "P1",
            "quantity": 1, "amount": amount, "discount": 0.0, "status": "completed"}
    body.update(extra)
    return json.dumps(body)


MESSAGES = [
    ("orders", 0, _order("O100", "C1")),
    ("orders", 1, _order("O100", "C1")),                                   # re-sent copy
    ("orders", 2, _order("O1", "C1", amount=99.0)),                        # stored id, changed payload
    ("orders", 3, '{"order_id": "O103", "customer_id": "C1"'),             # truncated JSON
    ("orders", 4, json.dumps({"order_id": "O104", "customer_id": "C1", "order_date": "2026-06-30T10:00:00",
                              "product_id": "P1", "quantity": 1, "amount": 1.0, "discount": 0.0})),  # no status
    ("orders", 5, _order("O105", "C1").replace('"amount": 10.0', '"amount": "10.0"')),  # number as text
    ("orders", 6, _order("O106", "C9")),                                   # unknown customer
    ("orders", 7, None),                                                   # null value
    ("orders", 8, _order("O108", "C2", order_date="2026-13-01T00:00:00")),  # impossible time
    ("orders", 9, _order("O109", "C2").replace('"customer_id": "C2"', '"customer_id": 2')),
    ("orders", 10, _order("O110", "C2", order_date="2026-04-01T00:00:00")),  # late but valid
    ("orders", 11, _order("O111", "C2") + " and more"),                     # text behind the object
    ("orders", 12, _order("O112", "C2") + "," + _order("O113", "C2")),      # two objects
    ("orders", 13, json.dumps({"order": json.loads(_order("O114", "C2"))})),  # columns inside another object
    ("orders", 14, _order("O115", "C2", quantity={"amount": 1}, note='"quantity": 1')),  # object in place of a number
    ("interactions", 0, json.dumps({"interaction_id": "I100", "customer_id": "C2",
                                    "event_time": "2026-07-01T08:00:00", "event_type": "login", "channel": "web"})),
    ("support-tickets", 0, json.dumps({"ticket_id": "T100", "customer_id": "C1", "created_at": "2026-07-02T09:00:00",
                                       "category": "billing", "note": "x" * 5000})),
]


def _expected(stored_ids, known):
    inserted, refused, seen = set(), set(), set(stored_ids)
    types = {spec.name: spec for spec in TOPIC_TABLES.values()}
    for topic, offset, value in MESSAGES:
        spec = TOPIC_TABLES[topic]
        try:
            body = json.loads(value) if value is not None else None
        except ValueError:
            body = None
        ok = isinstance(body, dict)
        for f in spec.schema.fields if ok else []:
            v = body.get(f.name)
            kind = f.dataType.simpleString()
            if v is None:
                ok = False
            elif kind in ("string", "timestamp_ntz") and not isinstance(v, str):
                ok = False
            elif kind in ("int", "bigint", "double") and (isinstance(v, bool) or not isinstance(v, (int, float))):
                ok = False
            elif kind == "timestamp_ntz":
                try:
                    dt.datetime.fromisoformat(v)
                except ValueError:
                    ok = False
        if not ok:
            refused.add((topic, offset, "malformed"))
            continue
        if body["customer_id"] not in known:
            refused.add((topic, offset, "unknown_customer"))
            continue
        key = body[spec.key]
        if key not in seen:
            seen.add(key)
            inserted.add((topic, key))
    assert types
    return inserted, refused


def _setup(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "source")
    customers(spark, [("C1", dt.date(2024, 1, 1)), ("C2", dt.date(2024, 2, 1))]).write.parquet(f"{src}/customers.parquet")
    purchases(spark, [("O1", "C1", dt.datetime(2025, 5, 1), 5.0)]).write.parquet(f"{src}/purchases.parquet")
    products(spark).write.parquet(f"{src}/products.parquet")
    interactions(spark).write.parquet(f"{src}/interactions.parquet")
    tickets(spark).write.parquet(f"{src}/support_tickets.parquet")
    rows = [(t, 0, o, BASE + dt.timedelta(seconds=o), None if v is None else re.sub("x", "x", v[:0]) + "C", v)
            for t, o, v in MESSAGES]
    spark.createDataFrame(rows, STREAM_MESSAGES.schema).write.parquet(f"{src}/stream_messages.parquet")
    store = BaseStore(spark, os.path.join(root, "base"))
    seed_if_empty(Tables(spark, src), store)
    return src, store, root


def _inserted(spark, src, store):
    out = set()
    raw = Tables(spark, src)
    for topic, spec in TOPIC_TABLES.items():
        ids = raw.read(spec.name).select(spec.key)
        for r in store.read(spec.name).join(ids, spec.key, "left_anti").collect():
            out.add((topic, r[spec.key]))
    return out


def test_ingest_matches_rules_and_replays_add_nothing(spark):
    src, store, root = _setup(spark)
    glob = f"{src}/stream_messages*.parquet"
    ingestor = Ingestor(spark, store, glob)
    ingestor.run()
    expected_in, expected_refused = _expected({"O1"}, {"C1", "C2"})
    assert _inserted(spark, src, store) == expected_in
    got_refused = {(r["topic"], r["offset"], r["reason"]) for r in ingestor.quarantine().collect()}
    assert got_refused == expected_refused
    before = {name: store.count(spec.name) for name, spec in TOPIC_TABLES.items()}
    Ingestor(spark, store, glob).run()
    Ingestor(spark, store, glob, checkpoint_root=os.path.join(root, "fresh-checkpoints")).run()
    after = {name: store.count(spec.name) for name, spec in TOPIC_TABLES.items()}
    assert before == after
    assert ingestor.quarantine().count() == len(expected_refused)


@pytest.mark.parametrize("when,ok", [
    ("2026-07-01", True), ("2026-07-01T10:00", True), ("2026-07-01T10:00:00.123456", True), ("2026-07-01T10:00:00Z", True),
    ("2026-7-1", False), ("2026", False), (" 2026-07-01", False), ("T10:00:00", False), ("2026-07-01 10:00:00", False), ("01/07/2026 10:00", False)])
def test_times_are_iso_text(spark, when, ok):
    rows = [("orders", 0, 0, BASE, "C", _order("O1", "C1", order_date=when))]
    assert decode(spark.createDataFrame(rows, STREAM_MESSAGES.schema), TopicSpec("orders", PURCHASES)).first()._ok is ok


def test_activity_counts_each_event_once(spark):
    src, store, root = _setup(spark)
    more = [("orders", 0, 20, BASE, "C", _order("O120", "C2", order_date="2026-01-05T00:00:00")),
            ("orders", 0, 21, BASE, "C", _order("O110", "C2")),
            ("support-tickets", 0, 22, BASE, "C", json.dumps({"ticket_id": "T101", "customer_id": "C2", "created_at": "2026-07-03T09:00:00",
                                                              "category": "cancellation_request"}))]

    def totals():
        activity = CustomerActivity(Ingestor(spark, store, f"{src}/stream_messages*"))
        activity.ingestor.run()
        activity.run()
        return {r.customer_id: tuple(r)[1:] for r in activity.totals().collect()}

    time = dt.datetime.fromisoformat
    first = {"C1": (2, 1, 0, time("2026-06-30T10:00:00"), time("2026-07-02T09:00:00")),
             "C2": (2, 1, 0, time("2026-04-01T00:00:00"), time("2026-07-01T08:00:00"))}
    assert totals() == first
    assert totals() == first
    # Messages that arrive between two calls, one of them with an id that is stored.
    spark.createDataFrame(more, STREAM_MESSAGES.schema).write.parquet(f"{src}/stream_messages_later.parquet")
    assert totals() == first | {"C2": (4, 2, 1, time("2026-01-05T00:00:00"), time("2026-07-03T09:00:00"))}


def test_load_starts_ingestion_anew(spark):
    src, store, _ = _setup(spark)
    Ingestor(spark, store, f"{src}/stream_messages*").run()
    before = _inserted(spark, src, store)
    load_raw_tables(Tables(spark, src), store)
    assert not _inserted(spark, src, store)
    Ingestor(spark, store, f"{src}/stream_messages*").run()
    assert _inserted(spark, src, store) == before


def test_seed_only_when_empty(spark):
    src, store, _ = _setup(spark)
    again = seed_if_empty(Tables(spark, src), store).first()
    assert (again["loaded"], again["stored_customers"]) == (False, 2)
