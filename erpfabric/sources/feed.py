"""Purchasing change feed of the TOTVS, Datasul, Senior and Teamsystem ERPs.

Every feed event carries the full purchase line after the change as a JSON payload with the
source's native field names; a delete carries only the line's key. This module parses the
payloads with each source's own field schema, tells well-formed events from malformed ones,
and reduces the feed to the current state of every purchase line.

The reductions are plain aggregations keyed by (source, order, line), so Spark combines
partial winners map-side before the shuffle and a hot key never reaches one task in bulk.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from erpfabric.functions.columns import text_date
from erpfabric.operators.changes import change_type

_S = StringType()
_L = LongType()
_D = DecimalType(18, 4)


@dataclass(frozen=True)
class FeedSource:
    """Native field names and formats of one ERP's purchase lines."""

    name: str
    fields: tuple  # (field, type) in payload order
    order: str
    line: str
    order_date: str
    date_format: str
    status: str
    item: str
    quantity: str
    unit_price: str
    delivery_date: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f, t, True) for f, t in self.fields])


TOTVS = FeedSource(
    name="TOTVS",
    fields=(
        ("NUM_PEDIDO", _S), ("DATA_EMISSAO", _S), ("STATUS_PEDIDO", _S), ("FORNECEDOR_ID", _S),
        ("COND_PAGTO", _S), ("SEQ_ITEM", _L), ("COD_PRODUTO", _S), ("QTD_PEDIDO", _D),
        ("VAL_UNITARIO", _D), ("QTD_ENTREGUE", _D), ("DESCONTO", _D),
    ),
    order="NUM_PEDIDO", line="SEQ_ITEM", order_date="DATA_EMISSAO", date_format="yyyyMMdd",
    status="STATUS_PEDIDO", item="COD_PRODUTO", quantity="QTD_PEDIDO", unit_price="VAL_UNITARIO",
)

DATASUL = FeedSource(
    name="Datasul",
    fields=(
        ("COD_PEDIDO", _S), ("DATA_EMISSAO", _S), ("STATUS", _S), ("COD_FORNEC", _S),
        ("NUM_SEQ", _L), ("COD_ITEM", _S), ("QTD_PEDIDA", _D), ("VALOR_UNITARIO", _D),
        ("QTD_ENTREGUE", _D), ("DESCONTO_ITEM", _D), ("SITUACAO", _S),
    ),
    order="COD_PEDIDO", line="NUM_SEQ", order_date="DATA_EMISSAO", date_format="yyyy-MM-dd",
    status="STATUS", item="COD_ITEM", quantity="QTD_PEDIDA", unit_price="VALOR_UNITARIO",
)

SENIOR = FeedSource(
    name="Senior",
    fields=(
        ("NUMERO_PEDIDO", _S), ("DATA_EMISSAO", _S), ("STATUS", _S), ("SEQ_ITEM", _L),
        ("CODIGO_PRODUTO", _S), ("QUANTIDADE", _D), ("VALOR_UNITARIO", _D), ("DATA_ENTREGA", _S),
    ),
    order="NUMERO_PEDIDO", line="SEQ_ITEM", order_date="DATA_EMISSAO", date_format="yyyy-MM-dd",
    status="STATUS", item="CODIGO_PRODUTO", quantity="QUANTIDADE", unit_price="VALOR_UNITARIO",
    delivery_date="DATA_ENTREGA",
)

TEAMSYSTEM = FeedSource(
    name="Teamsystem",
    fields=(
        ("ID_ORDINE", _S), ("DATA_ORDINE", _S), ("STATO", _S), ("RIGA", _L),
        ("CODICE_ARTICOLO", _S), ("QUANTITA", _D), ("PREZZO_UNITARIO", _D), ("DATA_CONSEGNA", _S),
    ),
    order="ID_ORDINE", line="RIGA", order_date="DATA_ORDINE", date_format="yyyyMMdd",
    status="STATO", item="CODICE_ARTICOLO", quantity="QUANTITA", unit_price="PREZZO_UNITARIO",
    delivery_date="DATA_CONSEGNA",
)

FEED_SOURCES: dict[str, FeedSource] = {s.name: s for s in (TOTVS, DATASUL, SENIOR, TEAMSYSTEM)}


def _struct_col(src: FeedSource) -> str:
    return f"_p_{src.name}"


def _per_source(parsed: DataFrame, pick) -> Column:
    """One value chosen from the struct of the row's own source (null for other sources)."""
    branches = [
        F.when(F.col("source") == F.lit(s.name), pick(s, F.col(_struct_col(s))))
        for s in FEED_SOURCES.values()
    ]
    return F.coalesce(*branches)


def _key_schema(src: FeedSource) -> StructType:
    return StructType([StructField(f, t, True) for f, t in src.fields if f in (src.order, src.line)])


def parse_feed(events: DataFrame, full: bool = False) -> DataFrame:
    """Adds the parsed payload of every event, with its key and well-formedness.

    Each source's payload is parsed with that source's field schema only; with
    ``full=False`` only the key fields are read, which is all the state reduction needs.
    Added columns:
    ``is_object`` (the payload is a JSON object), ``PurchaseOrder``, ``LineNo``,
    ``well_formed`` (object with non-null order and line numbers of its source) and
    ``Reason`` ('unparseable', 'missing_key' or null), plus one struct per source.
    """
    out = events
    for s in FEED_SOURCES.values():
        out = out.withColumn(
            _struct_col(s),
            F.when(
                F.col("source") == F.lit(s.name),
                F.from_json(F.col("payload"), s.schema if full else _key_schema(s)),
            ),
        )
    is_object = F.json_object_keys(F.col("payload")).isNotNull()
    order = _per_source(out, lambda s, c: c[s.order])
    line = _per_source(out, lambda s, c: c[s.line])
    out = out.withColumns({"is_object": is_object, "PurchaseOrder": order, "LineNo": line})
    well = F.col("is_object") & F.col("PurchaseOrder").isNotNull() & F.col("LineNo").isNotNull()
    reason = (
        F.when(~F.col("is_object"), F.lit("unparseable"))
        .when(~well, F.lit("missing_key"))
        .otherwise(F.lit(None).cast("string"))
    )
    return out.withColumns({"well_formed": well, "Reason": reason})


def payload_field(name_by_source, dtype: str | None = None) -> Column:
    """A field of the parsed payload whose native name differs per source.

    ``name_by_source`` maps a FeedSource to the field name, or None when the source has none.
    """
    branches = []
    for s in FEED_SOURCES.values():
        name = name_by_source(s)
        if name is None:
            continue
        branches.append(F.when(F.col("source") == F.lit(s.name), F.col(_struct_col(s))[name]))
    out = F.coalesce(*branches) if branches else F.lit(None)
    return out.cast(dtype) if dtype else out


def quarantine(events: DataFrame) -> DataFrame:
    """Events whose payload is not a JSON object or lacks its line key, one row per event id.

    IngestTime is the earliest arrival of the event id.
    """
    bad = parse_feed(events).where(~F.col("well_formed"))
    return bad.groupBy("event_id").agg(
        F.first("source").alias("Source"),
        F.first("op").alias("Op"),
        F.min("event_time").alias("EventTime"),
        F.min("ingest_time").alias("IngestTime"),
        F.first("Reason").alias("Reason"),
        F.first("payload").alias("Payload"),
    ).select(
        F.col("event_id").alias("EventId"),
        "Source", "Op", "EventTime", "IngestTime", "Reason", "Payload",
    )


LINE_KEY = ("source", "PurchaseOrder", "LineNo")


def line_winners(parsed: DataFrame) -> DataFrame:
    """The winning well-formed event of every line key, deletes included.

    The winner has the greatest event_time, ties broken by the greater event_id, whatever
    the arrival order. Replays of one event id carry equal content, so they cannot change
    the winner. Columns: source, PurchaseOrder, LineNo, op, EventId, EventTime, Payload.
    """
    good = parsed.where(F.col("well_formed"))
    ranked = F.struct(F.col("event_time"), F.col("event_id"))
    winner = F.max_by(
        F.struct(
            F.col("op").alias("op"),
            F.col("event_id").alias("EventId"),
            F.col("event_time").alias("EventTime"),
            F.col("payload").alias("Payload"),
        ),
        ranked,
    )
    return (
        good.groupBy(*LINE_KEY)
        .agg(winner.alias("w"))
        .select(*LINE_KEY, "w.op", "w.EventId", "w.EventTime", "w.Payload")
    )


def current_lines(events: DataFrame) -> DataFrame:
    """Current state of every purchase line: the key's winning event unless it is a delete."""
    return (
        line_winners(parse_feed(events))
        .where(F.col("op") != F.lit("D"))
        .select(*LINE_KEY, "EventId", "EventTime", "Payload")
    )


def line_history(events: DataFrame) -> DataFrame:
    """Every state that a purchase line has had, with the time it was in force.

    Events may arrive in any order; each event id counts once. An event is in force from its
    time (``ValidFrom``) to that of the line's next one (``ValidTo``, null for the last), a deletion
    ends the line until a later event, and an event replaced at the same instant has no row. The
    rows valid at a moment are :func:`current_lines` over the events up to it.
    """
    once = parse_feed(events.dropDuplicates(["event_id"])).where("well_formed")
    following = Window.partitionBy(*LINE_KEY).orderBy("event_time", "event_id")
    dated = once.withColumn("ValidTo", F.lead("event_time").over(following))
    in_force = (F.col("op") != F.lit("D")) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > F.col("event_time")))
    return dated.where(in_force).select(
        *LINE_KEY, F.col("event_id").alias("EventId"), F.col("event_time").alias("ValidFrom"), "ValidTo", F.col("payload").alias("Payload")
    )


def line_changes(events: DataFrame, since) -> DataFrame:
    """Purchase lines inserted, updated and deleted by the events ingested from ``since`` on.

    One grouped pass finds each line's state before ``since`` and its latest one. Columns:
    the line key, ChangeType and the latest Payload (null for deletes).
    """
    state, rank = F.struct("op", "payload"), F.struct("event_time", "event_id")
    before = F.when(F.col("ingest_time") < F.lit(since), rank)
    both = parse_feed(events).where("well_formed").groupBy(*LINE_KEY).agg(
        F.max_by(state, before).alias("_old"), F.max_by(state, rank).alias("_new")
    )
    old, new = (F.when(F.col(f"{c}.op") != F.lit("D"), F.col(f"{c}.payload")) for c in ("_old", "_new"))
    change = change_type(old.isNotNull(), new.isNotNull(), old.eqNullSafe(new))
    return both.select(*LINE_KEY, change.alias("ChangeType"), new.alias("Payload")).where("ChangeType is not null")


def _lines_of(current: DataFrame, src: FeedSource) -> DataFrame:
    """Current lines of one source with their payload parsed by that source's schema."""
    return current.where(F.col("source") == F.lit(src.name)).withColumn(
        "_p", F.from_json(F.col("Payload"), src.schema)
    )


def _approved_since(src: FeedSource, approved: str, since: str) -> Column:
    return (F.col(f"_p.{src.status}") == F.lit(approved)) & (
        F.col(f"_p.{src.order_date}") >= F.lit(since)
    )


def extract_totvs(current: DataFrame, since: str = "20240101") -> DataFrame:
    """TOTVS purchase lines of approved orders issued since ``since`` ('yyyyMMdd' text)."""
    s = TOTVS
    return _lines_of(current, s).where(_approved_since(s, "APROVADO", since)).select(
        F.col("PurchaseOrder"),
        F.col("LineNo"),
        text_date("_p.DATA_EMISSAO", s.date_format).alias("OrderDate"),
        F.col("_p.FORNECEDOR_ID").alias("Vendor"),
        F.col("_p.COND_PAGTO").alias("PaymentTerms"),
        F.col("_p.COD_PRODUTO").alias("Item"),
        F.col("_p.QTD_PEDIDO").alias("Quantity"),
        F.col("_p.VAL_UNITARIO").alias("UnitPrice"),
        F.col("_p.QTD_ENTREGUE").alias("DeliveredQty"),
        F.col("_p.DESCONTO").alias("Discount"),
        F.col("_p.STATUS_PEDIDO").alias("Status"),
    )


def extract_datasul(current: DataFrame, since: str = "2024-01-01") -> DataFrame:
    """Datasul purchase lines of approved orders issued since ``since`` whose line is confirmed."""
    s = DATASUL
    kept = _approved_since(s, "APROVADO", since) & (F.col("_p.SITUACAO") == F.lit("CONFIRMADO"))
    return _lines_of(current, s).where(kept).select(
        F.col("PurchaseOrder"),
        F.col("LineNo"),
        text_date("_p.DATA_EMISSAO", s.date_format).alias("OrderDate"),
        F.col("_p.COD_FORNEC").alias("Vendor"),
        F.col("_p.STATUS").alias("Status"),
        F.col("_p.COD_ITEM").alias("Item"),
        F.col("_p.QTD_PEDIDA").alias("Quantity"),
        F.col("_p.VALOR_UNITARIO").alias("UnitPrice"),
        F.col("_p.QTD_ENTREGUE").alias("DeliveredQty"),
        F.col("_p.DESCONTO_ITEM").alias("DiscountPct"),
    )


def extract_senior(current: DataFrame, since: str = "2024-01-01") -> DataFrame:
    """Senior purchase lines of approved orders issued since ``since``; any quantity is kept."""
    s = SENIOR
    return _lines_of(current, s).where(_approved_since(s, "APROVADO", since)).select(
        F.col("PurchaseOrder"),
        F.col("LineNo"),
        text_date("_p.DATA_EMISSAO", s.date_format).alias("OrderDate"),
        F.col("_p.CODIGO_PRODUTO").alias("Item"),
        F.col("_p.QUANTIDADE").alias("Quantity"),
        F.col("_p.VALOR_UNITARIO").alias("UnitPrice"),
        text_date("_p.DATA_ENTREGA", "yyyy-MM-dd").alias("DeliveryDate"),
        F.col("_p.STATUS").alias("Status"),
    )


def extract_teamsystem(current: DataFrame, since: str = "20240101") -> DataFrame:
    """Teamsystem purchase lines of approved orders ('APPROVATO') dated since ``since``."""
    s = TEAMSYSTEM
    return _lines_of(current, s).where(_approved_since(s, "APPROVATO", since)).select(
        F.col("PurchaseOrder"),
        F.col("LineNo"),
        text_date("_p.DATA_ORDINE", s.date_format).alias("OrderDate"),
        F.col("_p.CODICE_ARTICOLO").alias("Item"),
        F.col("_p.QUANTITA").alias("Quantity"),
        F.col("_p.PREZZO_UNITARIO").alias("UnitPrice"),
        text_date("_p.DATA_CONSEGNA", "yyyyMMdd").alias("DeliveryDate"),
        F.col("_p.STATO").alias("Status"),
    )


def standardized_events(parsed: DataFrame) -> DataFrame:
    """Well-formed insert and update events as standardized purchase-line events.

    Per event: EventId, Source, Op, EventTime, PurchaseOrder, LineNo, Item, Quantity,
    UnitPrice, OrderDate (in the source's date format, null if invalid), DeliveryDate and
    Status. Replays are not removed here.
    """
    def order_date() -> Column:
        return F.coalesce(*[
            F.when(F.col("source") == F.lit(s.name), text_date(F.col(_struct_col(s))[s.order_date], s.date_format))
            for s in FEED_SOURCES.values()
        ])

    def delivery_date() -> Column:
        return F.coalesce(*[
            F.when(F.col("source") == F.lit(s.name), text_date(F.col(_struct_col(s))[s.delivery_date], s.date_format))
            for s in FEED_SOURCES.values() if s.delivery_date
        ])

    kept = parsed.where(F.col("well_formed") & (F.col("op") != F.lit("D")))
    return kept.select(
        F.col("event_id").alias("EventId"),
        F.col("source").alias("Source"),
        F.col("op").alias("Op"),
        F.col("event_time").alias("EventTime"),
        F.col("PurchaseOrder"),
        F.col("LineNo"),
        payload_field(lambda s: s.item).alias("Item"),
        payload_field(lambda s: s.quantity, "decimal(18,4)").alias("Quantity"),
        payload_field(lambda s: s.unit_price, "decimal(18,4)").alias("UnitPrice"),
        order_date().alias("OrderDate"),
        delivery_date().cast("date").alias("DeliveryDate"),
        payload_field(lambda s: s.status).alias("Status"),
    )



# Extract filters per source: (approved status, since text in the source's date format,
# extra line condition).
EXTRACT_RULES = {
    "TOTVS": ("APROVADO", "20240101", None),
    "Datasul": ("APROVADO", "2024-01-01", ("SITUACAO", "CONFIRMADO")),
    "Senior": ("APROVADO", "2024-01-01", None),
    "Teamsystem": ("APPROVATO", "20240101", None),
}

# Canonical purchase-line fields of each feed source: canonical name -> native field.
CANONICAL_FIELDS = {
    "TOTVS": {"Vendor": "FORNECEDOR_ID", "PaymentTerms": "COND_PAGTO", "DeliveredQty": "QTD_ENTREGUE",
              "Discount": "DESCONTO"},
    "Datasul": {"Vendor": "COD_FORNEC", "DeliveredQty": "QTD_ENTREGUE", "DiscountPct": "DESCONTO_ITEM"},
    "Senior": {"DeliveryDate": "DATA_ENTREGA"},
    "Teamsystem": {"DeliveryDate": "DATA_CONSEGNA"},
}


def feed_lines(current: DataFrame) -> DataFrame:
    """The extracts of all four feed sources as canonical purchase lines, in one pass.

    Equal to the union of the four per-source extracts after standardization, but the
    current lines are scanned and their payloads parsed once for all sources.
    """
    parsed = current
    for s in FEED_SOURCES.values():
        parsed = parsed.withColumn(
            _struct_col(s), F.when(F.col("source") == F.lit(s.name), F.from_json(F.col("Payload"), s.schema))
        )

    def pick(fn) -> Column:
        branches = []
        for s in FEED_SOURCES.values():
            value = fn(s, F.col(_struct_col(s)))
            if value is not None:
                branches.append(F.when(F.col("source") == F.lit(s.name), value))
        return F.coalesce(*branches) if branches else F.lit(None)

    def keep(s: FeedSource, c: Column) -> Column:
        status, since, extra = EXTRACT_RULES[s.name]
        cond = (c[s.status] == F.lit(status)) & (c[s.order_date] >= F.lit(since))
        if extra:
            cond = cond & (c[extra[0]] == F.lit(extra[1]))
        return cond

    def canonical(name: str, dtype: str) -> Column:
        def one(s: FeedSource, c: Column):
            native = CANONICAL_FIELDS[s.name].get(name)
            if native is None:
                return None
            if name == "DeliveryDate":
                return text_date(c[native], "yyyyMMdd" if s.name == "Teamsystem" else "yyyy-MM-dd")
            return c[native]
        return pick(one).cast(dtype).alias(name)

    kept = parsed.where(F.coalesce(pick(keep), F.lit(False)))
    return kept.select(
        F.col("source").alias("Source"),
        F.col("PurchaseOrder"),
        F.col("LineNo"),
        pick(lambda s, c: c[s.item]).cast("string").alias("Item"),
        pick(lambda s, c: c[s.quantity]).cast("decimal(18,4)").alias("Quantity"),
        pick(lambda s, c: c[s.unit_price]).cast("decimal(18,4)").alias("UnitPrice"),
        pick(lambda s, c: text_date(c[s.order_date], s.date_format)).alias("OrderDate"),
        canonical("DeliveryDate", "date"),
        canonical("Vendor", "string"),
        canonical("DeliveredQty", "decimal(18,4)"),
        canonical("Discount", "decimal(18,4)"),
        canonical("DiscountPct", "decimal(18,4)"),
        canonical("PaymentTerms", "string"),
    )
