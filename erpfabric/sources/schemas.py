"""Declared schemas of the landed raw tables.

Types are fixed here, once, at the source boundary; nothing downstream infers a type.
Codes stay text so leading zeros and trailing blanks survive.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()

EKKO = _schema(("EBELN", S), ("BSART", S), ("BEDAT", S), ("AEDAT", S), ("LIFNR", S), ("WAERS", S))

EKPO = _schema(
    ("EBELN", S),
    ("EBELP", IntegerType()),
    ("MATNR", S),
    ("TXZ01", S),
    ("MENGE", DecimalType(13, 3)),
    ("MEINS", S),
    ("NETPR", DecimalType(11, 2)),
    ("LOEKZ", S),
)

EKET = _schema(
    ("EBELN", S),
    ("EBELP", IntegerType()),
    ("ETENR", IntegerType()),
    ("EINDT", S),
    ("MENGE_ET", DecimalType(13, 3)),
    ("WEMNG", DecimalType(13, 3)),
)

PO_FEED = _schema(
    ("event_id", LongType()),
    ("source", S),
    ("op", S),
    ("event_time", TimestampType()),
    ("ingest_time", TimestampType()),
    ("payload", S),
)

PO_HISTORY = _schema(
    ("DocId", LongType()),
    ("Source", S),
    ("PurchaseOrder", S),
    ("Item", S),
    ("DocType", S),
    ("PostingDate", DateType()),
    ("Qty", DecimalType(18, 4)),
    ("RejectedQty", DecimalType(18, 4)),
    ("Amount", DecimalType(18, 4)),
    ("PaymentDate", DateType()),
)

VENDOR_MASTER = _schema(
    ("Source", S),
    ("VendorId", S),
    ("VendorName", S),
    ("SortKey", S),
    ("Country", S),
    ("Category", S),
    ("Rating", IntegerType()),
    ("Blocked", BooleanType()),
    ("PaymentTerms", S),
)

F4105 = _schema(
    ("IMLITM", S),
    ("IMDSC1", S),
    ("COUNCS", LongType()),
    ("LANL", LongType()),
    ("MOH", LongType()),
    ("CSTD", LongType()),
    ("FIXC", DecimalType(18, 4)),
    ("TXR", DecimalType(6, 4)),
)

F4211 = _schema(
    ("SDDOCO", LongType()),
    ("SDLNID", LongType()),
    ("SDDCTO", S),
    ("SDLITM", S),
    ("SDUPRC", LongType()),
    ("SDQSOL", DecimalType(18, 4)),
    ("SDIVD", S),
    ("SDSPATTN", S),
)

STOCK_LEVELS = _schema(("Item", S), ("Period", DateType()), ("OnHand", DecimalType(18, 4)))

BALANCES = _schema(
    ("ACCOUNT", S),
    ("YEAR", S),
    ("PERIOD", S),
    ("ENTITY", S),
    ("SCENARIO", S),
    ("CUSTOM1", S),
    ("CURRENCY", S),
    ("VALUE", DecimalType(18, 4)),
)

ACCOUNTS = _schema(("ACCOUNT_ID", S), ("DESCRIPTION", S), ("ACCOUNT_TYPE", S), ("PARENT", S))

FX_RATES = _schema(("Currency", S), ("ValidFrom", DateType()), ("RateToUSD", DecimalType(18, 6)))

ADJUSTMENTS = _schema(
    ("AdjustmentId", LongType()), ("Account", S), ("Entity", S), ("Period", DateType()), ("Standard", S), ("Amount", DecimalType(18, 4))
)

RECEIVABLES = _schema(
    ("InvoiceId", LongType()), ("Customer", S), ("DueDate", DateType()), ("OpenAmount", DecimalType(18, 4)), ("Currency", S)
)

RAW_TABLES: dict[str, StructType] = {
    "ekko": EKKO,
    "ekpo": EKPO,
    "eket": EKET,
    "po_feed": PO_FEED,
    "po_history": PO_HISTORY,
    "vendor_master": VENDOR_MASTER,
    "f4105": F4105,
    "f4211": F4211,
    "stock_levels": STOCK_LEVELS,
    "balances": BALANCES,
    "accounts": ACCOUNTS,
    "fx_rates": FX_RATES,
    "adjustments": ADJUSTMENTS,
    "receivables": RECEIVABLES,
}
