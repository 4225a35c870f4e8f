"""Logs of parts, the order book and histories of purchase lines, on events made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from erpfabric.plans.matching import invoice_receipt_matching
from erpfabric.sources import feed
from erpfabric.sources.schemas import PO_FEED, PO_HISTORY
from erpfabric.streaming import feed_stream, order_book
from erpfabric.streaming.part_log import PartLog, outermost
from pyspark.sql import functions as F

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _events(n, seed=4):
    """Inserts, changes and deletions of a few lines, in any order, some twice and some at one time."""
    chance, rows = random.Random(seed), []
    for i in range(n):
        time = START + dt.timedelta(hours=chance.randrange(n // 3))
        op, order = chance.choice("IUUD"), f"OA-{chance.randrange(4)}"
        body = {"ID_ORDINE": order, "RIGA": 1 + chance.randrange(2)}
        if op != "D":
            body |= {"STATO": "APPROVATO", "DATA_ORDINE": "20240301", "CODICE_ARTICOLO": "A ", "QUANTITA": chance.randrange(9)}
        rows.append((i, "Teamsystem", op, time, time + dt.timedelta(days=1), json.dumps(body)))
    return rows + rows[::7] + [(n, "Senior", "I", START, START, "{")]


def _land(spark, rows, schema, folder):
    """One row group of the rows per call, as a feed would deliver them."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_outermost_parts():
    assert outermost([(0, 0), (1, 1), (0, 3), (4, 4), (2, 2), (5, 5)]) == [(0, 3), (4, 4), (5, 5)]


def test_a_batch_writes_its_own_rows_and_merges_carry(spark, scratch_dir):
    log = PartLog(spark, scratch_dir + "/t", "k int, v int", lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")))
    for batch in range(9):
        log.append(spark.createDataFrame([(batch % 3, batch)], "k int, v int"), batch)
        if batch in (3, 4):  # the batch runs again after a crash before its commit
            log.append(spark.createDataFrame([(batch % 3, batch)], "k int, v int"), batch)
        if batch == 6:
            assert outermost(log.parts()) == [(0, 3), (4, 4), (5, 5), (6, 6)]
            assert spark.read.parquet(log.path((6, 6))).count() == 1
            assert (1, 1) not in log.parts()  # merged and no longer needed
    assert outermost(log.parts()) == [(0, 3), (4, 7), (8, 8)]
    assert _sorted(log.read()) == [(0, 6), (1, 7), (2, 8)]


def test_current_lines_over_many_batches_with_restarts(spark, scratch_dir):
    rows, folder = _events(90), scratch_dir + "/in"
    for i in range(0, len(rows), 9):
        _land(spark, rows[i : i + 9], PO_FEED, folder)
        if i % 27 == 0:
            feed_stream.run_current_lines(spark, folder, scratch_dir + "/t", scratch_dir + "/c", scratch_dir + "/q", 1)
    feed_stream.run_current_lines(spark, folder, scratch_dir + "/t", scratch_dir + "/c", scratch_dir + "/q", 1)
    got = feed_stream.read_current_lines(spark, scratch_dir + "/t")
    assert _sorted(got) == _sorted(feed.current_lines(spark.createDataFrame(rows, PO_FEED))) and got.count() > 2


def test_history_gives_the_lines_of_any_moment(spark):
    rows = _events(60)
    events = spark.createDataFrame(rows, PO_FEED)
    history = feed.line_history(events).collect()
    assert len({(r.PurchaseOrder, r.LineNo, r.ValidFrom) for r in history}) == len(history)
    for hour in (0, 3, 8, 15, 40):
        moment = START + dt.timedelta(hours=hour)
        naive = moment.replace(tzinfo=None)
        current = feed.current_lines(events.where(F.col("event_time") <= F.lit(moment))).select("PurchaseOrder", "LineNo", "EventId", "Payload")
        valid = [
            (r.PurchaseOrder, r.LineNo, r.EventId, r.Payload)
            for r in history if _utc(r.ValidFrom) <= naive and (r.ValidTo is None or _utc(r.ValidTo) > naive)
        ]
        assert sorted(valid) == _sorted(current)


def _utc(time):
    """Spark returns local times; compare them as UTC."""
    return time.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_order_book_in_any_order_of_arrival(spark, scratch_dir):
    rows, receipts = _events(60), []
    for i in range(12):
        order, qty, day = f"OA-{i % 5}", Decimal(i), dt.date(2024, 4, 1 + i)
        receipts.append((i, "Teamsystem", order, "A", "GR" if i % 4 else "IR", day, qty, None, Decimal(1), None))
    receipts += receipts[:5]
    events, documents, base = (f"{scratch_dir}/{x}" for x in ("events", "documents", "book"))
    for part in range(2):  # receipts of orders that are not there yet come first, and half of all comes after a restart
        _land(spark, rows[::-1][part::2], PO_FEED, events)
        _land(spark, receipts[part::2], PO_HISTORY, documents)
        order_book.run_order_book(spark, events, documents, base, 1)
    received = spark.createDataFrame(receipts, PO_HISTORY).where("DocType = 'GR'").dropDuplicates(["DocId"])
    lines = feed.feed_lines(feed.current_lines(spark.createDataFrame(rows, PO_FEED)))
    got = order_book.read_order_book(spark, base)
    assert _sorted(got) == _sorted(order_book.open_orders(lines, received))
    for r in got.collect():
        own = [x for x in receipts[:12] if x[2] == r.PurchaseOrder and x[4] == "GR"]
        assert r.Item == "A" and r.ReceivedQty == sum(x[6] for x in own) and r.OpenQty == max(r.OrderedQty - r.ReceivedQty, 0)
        assert r.LastReceipt == max((x[5] for x in own), default=None)


def test_invoices_meet_receipts_unit_by_unit(spark):
    chance, rows = random.Random(8), []
    for i in range(160):
        day = None if i % 11 == 0 else dt.date(2024, 1, 1 + chance.randrange(9))
        qty = Decimal(chance.randrange(-1, 9))
        rows.append((i, "SAP", f"P{chance.randrange(12)}", "I", chance.choice(["GR", "IR"]), day, qty, None, qty * 3, None))
    rows += [(900, "SAP", "X", "I", "GR", None, Decimal(6), None, Decimal(60), None), (901, "SAP", "X", "I", "GR", None, Decimal(4), None, Decimal(50), None),
             (902, "SAP", "X", "I", "IR", None, Decimal(8), None, Decimal(88), None)]
    units = {}
    for doc in sorted(rows, key=lambda r: (r[5] is None, r[5] or dt.date.min, r[0])):
        units.setdefault(doc[2], {"GR": [], "IR": []})[doc[4]] += [doc[0]] * int(doc[6])
    expected = {}
    for sides in units.values():
        n = max(map(len, sides.values()))
        for pair in zip(*(side + [None] * (n - len(side)) for side in sides.values()), strict=True):
            expected[pair] = expected.get(pair, 0) + 1
    got = invoice_receipt_matching(spark.createDataFrame(rows + rows[::3], PO_HISTORY)).collect()
    assert {(r.ReceiptId, r.InvoiceId): r.Quantity for r in got} == expected and len(got) == len(expected)
    example = {(r.ReceiptId, r.InvoiceId): (r.ReceivedAmount, r.InvoicedAmount) for r in got if r.PurchaseOrder == "X"}
    assert example == {(900, 902): (60, 66), (901, 902): (25, 22), (901, None): (25, None)}
