"""Formats conversations for training, with typed content parts and a loss mask.

A turn is a role and a list of parts: text, images, audio and documents. A visitor per type
turns each part into text: attachments become placeholders, in order, and are recorded with their
reference and the number of tokens they will expand to. Neighbouring texts are joined and then
escaped, so that two of them can't make up a control string either.

``<|`` opens a control string, so a text may not hold one. Escaping puts a backslash between
``<`` and ``|`` and one more where there are some already; reading takes one away again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpfabric.llm.batches import quoted

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _attachment(kind: str, tokens: Callable[[Column], Column]) -> Callable[[Column], Column]:
    def visit(part: Column) -> Column:
        count = F.coalesce(tokens(part), F.lit(0)).cast("long")
        return F.struct(F.lit(f"<|{kind}|>").alias("text"), F.lit(kind).alias("type"), part["ref"].alias("ref"), count.alias("tokens"))

    return visit


def _text(part: Column) -> Column:
    text = F.coalesce(part["text"], F.lit(""))
    none = F.lit(None).cast("string")
    return F.struct(text.alias("text"), none.alias("type"), none.alias("ref"), F.lit(0).cast("long").alias("tokens"))


#: How each type of part is written. Other types are taken as text.
VISITORS = {
    "image": _attachment("image", lambda p: F.ceil(p["width"] / PATCH) * F.ceil(p["height"] / PATCH)),
    "audio": _attachment("audio", lambda p: F.ceil(p["seconds"] * AUDIO_RATE)),
    "document": _attachment("document", lambda p: p["pages"] * PAGE_TOKENS),
}


def visit(part: Column) -> Column:
    """The part as text, with its type, reference and expanded tokens if it is an attachment."""
    return reduce(lambda rest, kind: F.when(part["type"] == kind, VISITORS[kind](part)).otherwise(rest), VISITORS, _text(part))


def joined(seen: Column) -> Column:
    """The visited parts as one text: runs of texts escaped as a whole, between placeholders."""
    def add(done: Column, part: Column) -> Column:
        closed = F.concat(done["closed"], escape(done["open"]), part["text"])
        return F.when(
            part["type"].isNull(), F.struct(done["closed"].alias("closed"), F.concat(done["open"], part["text"]).alias("open"))
        ).otherwise(F.struct(closed.alias("closed"), F.lit("").alias("open")))

    start = F.struct(F.lit("").alias("closed"), F.lit("").alias("open"))
    return F.aggregate(seen, start, add, lambda done: F.concat(done["closed"], escape(done["open"])))


def text_part(text: Column) -> Column:
    """A list of parts that holds one text."""
    fields = [F.lit("text"), text] + [F.lit(None)] * 5
    return F.array(F.struct(*[f.alias(f"f{i}") for i, f in enumerate(fields)])).cast(PARTS)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One row per conversation from rows of ``turn``, ``role`` and ``parts`` (``PARTS``).

    ``formatted`` is the text; ``loss_spans`` says which characters of it the assistant's
    turns take up (begin, from 0, and length, in code points); ``attachments`` lists type,
    reference and tokens in order of their placeholders; ``n_turns`` and ``expanded_tokens``
    count. Null roles, texts and part lists are empty. Turns of one number are put in order of
    their role and text, and rows without a conversation id form one conversation.
    """
    role = F.regexp_replace(F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "%", "%25"), "\n", "%0A")
    seen = F.transform(F.coalesce("parts", F.array().cast(PARTS)), visit)
    rows = turns.select(F.col(quoted(conversation)).alias("key"), F.col(quoted(turn)).alias("turn"), role.alias("role"), seen.alias("seen"))
    rows = rows.withColumn("body", joined(F.col("seen")))
    rows = rows.withColumn("head", F.length("role") + len(BEGIN) + 1).withColumn("size", F.length("body"))
    before = Window.partitionBy("key").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("head") + F.col("size") + len(END)).over(before), F.lit(0))
    kept = F.filter("seen", lambda s: s["type"].isNotNull())
    listed = rows.select("key", F.struct(start.alias("start"), "role", "body", "head", "size", kept.alias("attached")).alias("t"))
    grouped = listed.groupBy("key").agg(F.sort_array(F.collect_list("t")).alias("t"))
    piece = F.transform("t", lambda t: F.concat(F.lit(BEGIN), t["role"], F.lit("\n"), t["body"], F.lit(END)))
    learnt = F.transform(
        F.filter("t", lambda t: t["role"] == "assistant"),
        lambda t: F.struct((t["start"] + t["head"]).alias("begin"), t["size"].cast("long").alias("length")),
    )
    attached = F.transform(F.flatten(F.transform("t", lambda t: t["attached"])), lambda s: s.dropFields("text"))
    return grouped.select(
        F.col("key").alias(conversation),
        F.size("t").cast("long").alias("n_turns"),
        F.array_join(piece, "").alias("formatted"),
        learnt.alias("loss_spans"),
        attached.alias("attachments"),
    ).withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped; placeholders stay."""
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    pieces = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        begin = F.length(role) + 2
        text = piece.substr(begin, F.length(piece) - begin + 1 - len(END))
        name = unescape(F.regexp_replace(F.regexp_replace(role, "%0A", "\n"), "%25", "%"))
        return F.struct(name.alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def read_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(spans, lambda s: unescape(formatted.substr((s["begin"] + 1).cast("int"), s["length"].cast("int"))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats the rows (``conv_id``, ``turn``, ``role``, ``text``) and digests what reads back."""
    made = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = made.withColumns({"turns": read_turns(F.col("formatted")), "learnt": F.array_join(read_loss(F.col("formatted"), F.col("loss_spans")), "")})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
