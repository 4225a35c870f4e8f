"""Change-feed parsing, current state, quarantine and the streams over it.

Every event here is made up for the test, including the malformed payloads.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from erpfabric.sources import feed
from erpfabric.sources.schemas import PO_FEED
from erpfabric.streaming import feed_stream as stream

UTC = dt.timezone.utc


def _t(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


def _totvs(order, seq, qty, price="10.5", status="APROVADO", date="20240301"):
    return json.dumps({
        "NUM_PEDIDO": order, "DATA_EMISSAO": date, "STATUS_PEDIDO": status, "FORNECEDOR_ID": "003001",
        "COND_PAGTO": "30/60/90", "SEQ_ITEM": seq, "COD_PRODUTO": "10000001", "QTD_PEDIDO": qty,
        "VAL_UNITARIO": float(price), "QTD_ENTREGUE": 0, "DESCONTO": 1.0,
    })


# (event_id, source, op, event_time, ingest_time, payload)
EVENTS = [
    (1, "TOTVS", "I", _t(1), _t(1, 1), _totvs("000001", 1, 5)),
    (1, "TOTVS", "I", _t(1), _t(2, 1), _totvs("000001", 1, 5)),  # replay of event 1
    (2, "TOTVS", "U", _t(3), _t(3, 1), _totvs("000001", 1, 7)),
    (3, "TOTVS", "U", _t(2), _t(9, 1), _totvs("000001", 1, 6)),  # late, older: loses to 2
    (4, "TOTVS", "I", _t(1), _t(1, 2), _totvs("000001", 2, 1)),
    (5, "TOTVS", "D", _t(5), _t(5, 1), json.dumps({"NUM_PEDIDO": "000001", "SEQ_ITEM": 2})),
    (6, "TOTVS", "U", _t(4), _t(12, 1), _totvs("000001", 2, 9)),  # late, before the delete
    (7, "Datasul", "I", _t(1), _t(1, 3), '{"COD_PEDIDO": "9", "NUM_SEQ": 1, "QTD_PEDIDA": 2'),
    (8, "Senior", "I", _t(1), _t(1, 4), json.dumps({"NUMERO_PEDIDO": "45", "QUANTIDADE": 1})),
    (9, "Teamsystem", "I", _t(2), _t(2, 4), json.dumps({"ID_ORDINE": "OA-1", "RIGA": 1, "QUANTITA": 0, "PREZZO_UNITARIO": 3})),
    (10, "Teamsystem", "I", _t(2), _t(2, 5), json.dumps({"ID_ORDINE": "OA-1", "RIGA": 2, "QUANTITA": 4, "PREZZO_UNITARIO": 2.5})),
    (11, "Teamsystem", "U", _t(6), _t(6, 5), json.dumps({"ID_ORDINE": "OA-1", "RIGA": 2, "QUANTITA": 3, "PREZZO_UNITARIO": 2.5})),
    (12, "Teamsystem", "U", _t(6), _t(6, 6), json.dumps({"ID_ORDINE": "OA-1", "RIGA": 2, "QUANTITA": 8, "PREZZO_UNITARIO": 2.5})),
    (13, "Senior", "I", _t(3), _t(3, 3), "[1, 2]"),
]


def _df(spark, rows=EVENTS):
    return spark.createDataFrame(rows, PO_FEED)


def test_current_lines_pick_latest_event_and_honour_deletes(spark):
    got = {(r.source, r.PurchaseOrder, r.LineNo): r.EventId for r in feed.current_lines(_df(spark)).collect()}
    # Line 2 of TOTVS order 1 stays deleted although an older update arrived late; the
    # Teamsystem tie on event_time goes to the greater event id.
    assert got == {("TOTVS", "000001", 1): 2, ("Teamsystem", "OA-1", 1): 9, ("Teamsystem", "OA-1", 2): 12}


def test_quarantine_reasons(spark):
    got = {r.EventId: r.Reason for r in feed.quarantine(_df(spark)).collect()}
    assert got == {7: "unparseable", 8: "missing_key", 13: "unparseable"}


def test_current_lines_stream_equals_batch_after_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    table, ckpt, quar = f"{scratch_dir}/t", f"{scratch_dir}/c", f"{scratch_dir}/q"
    spark.createDataFrame(EVENTS[:6], PO_FEED).coalesce(1).write.parquet(f"{src}/x1.parquet")
    stream.run_current_lines(spark, f"{src}/*", table, ckpt, quar)
    first = stream.read_current_lines(spark, table).count()
    assert first == 1  # line 1 live, line 2 deleted
    stream.run_current_lines(spark, f"{src}/*", table, ckpt, quar)  # restart with no new input
    spark.createDataFrame(EVENTS[6:], PO_FEED).coalesce(1).write.parquet(f"{src}/x2.parquet")
    stream.run_current_lines(spark, f"{src}/*", table, ckpt, quar)
    got = sorted(tuple(r) for r in stream.read_current_lines(spark, table).collect())
    exp = sorted(tuple(r) for r in feed.current_lines(_df(spark)).collect())
    assert got == exp
    quarantined = spark.read.parquet(quar).select("event_id").distinct().count()
    assert quarantined == 3


def test_ingest_stream_drops_replays_across_restarts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    sink, ckpt, quar = f"{scratch_dir}/s", f"{scratch_dir}/c", f"{scratch_dir}/q"
    spark.createDataFrame(EVENTS[:1], PO_FEED).coalesce(1).write.parquet(f"{src}/x1.parquet")
    stream.run_ingest(spark, f"{src}/*", sink, ckpt, quar)
    spark.createDataFrame(EVENTS[1:], PO_FEED).coalesce(1).write.parquet(f"{src}/x2.parquet")
    stream.run_ingest(spark, f"{src}/*", sink, ckpt, quar)
    stream.run_ingest(spark, f"{src}/*", sink, ckpt, quar)
    got = spark.read.parquet(sink)
    ids = [r.EventId for r in got.select("EventId").collect()]
    assert sorted(ids) == [1, 2, 3, 4, 6, 10, 11, 12]  # no deletes, no replay, no zero quantity
    assert got.where(F.col("EventId") == 10).first().DeliveryDate is None


def test_daily_value_stream_equals_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    table, ckpt, quar = f"{scratch_dir}/t", f"{scratch_dir}/c", f"{scratch_dir}/q"
    spark.createDataFrame(EVENTS[:5], PO_FEED).coalesce(1).write.parquet(f"{src}/x1.parquet")
    stream.run_daily_order_value(spark, f"{src}/*", table, ckpt, quar)
    spark.createDataFrame(EVENTS[5:], PO_FEED).coalesce(1).write.parquet(f"{src}/x2.parquet")
    stream.run_daily_order_value(spark, f"{src}/*", table, ckpt, quar)
    got = {(r.source, r.Day): (r.NewLines, float(r.NewValue)) for r in stream.read_daily_order_value(spark, table).collect()}
    assert got == {
        ("TOTVS", dt.date(2024, 3, 1)): (2, 5 * 10.5 + 1 * 10.5),
        ("Teamsystem", dt.date(2024, 3, 2)): (2, 0.0 + 10.0),
    }
