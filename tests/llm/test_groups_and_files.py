from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

from erpfabric.llm import chat, sharding, simhash, warc
from erpfabric.llm.components import connected_components


def groups(links, nodes):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_a_chain_and_random_links(spark):
    chance = random.Random(2)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    links = chain + [(chance.randint(0, 200), chance.randint(0, 200)) for _ in range(120)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups(links, {n for a, b in links if a != b for n in (a, b)})


@pytest.mark.parametrize("limit", [32, 2])
def test_fingerprints_within_two_bits_are_linked(spark, monkeypatch, limit):
    """The same groups whether posting lists are paired or count as long."""
    monkeypatch.setattr(simhash, "LIST_LIMIT", limit)
    chance = random.Random(3)
    values = [chance.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        values.append(chance.choice(values) ^ (1 << chance.randrange(64)) ^ (1 << chance.randrange(64)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if (a ^ b).bit_count() <= 2]
    expected = groups(links, range(len(values)))
    frame = spark.createDataFrame(list(enumerate(signed)), "doc_id long, simhash long")
    found = frame.join(simhash.near_duplicate_groups(frame), "simhash").collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def fingerprint(text: str | None, shingle: int) -> str:
    """Every bit that more than half of the shingles' hashes have."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64(x.encode(), seed=42).intdigest() for x in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_fingerprints_match_brute_force(spark, odd_docs):
    chance = random.Random(5)
    made = [" ".join(chance.choices(["A", "b", "Éa", "\u00a0", "漢", "x\n", "\t"], k=n)) for n in [*range(1, 9), 40, 300]]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    for frame in (docs, odd_docs):
        texts = {r.doc_id: r.text for r in frame.collect()}
        for r in simhash.near_duplicates(frame.select("doc_id", "text"), shingle=3).collect():
            assert r.fingerprint == fingerprint(texts[r.doc_id], 3), r.doc_id


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert {k[0]: v for k, v in found.items() if k[1] == "0" * 16} == {3: 3, 4: 3, 6: 3}
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    left = [r.doc_id for r in kept.collect()]
    assert left.count(1) == 1 and 3 in left and None in left and 4 not in left and 6 not in left
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.keep_one_per_group(no_docs).count() == 0


@pytest.mark.parametrize("chunk", [1 << 20, 700])
def test_archives_return_all_payloads(spark, monkeypatch, chunk):
    monkeypatch.setattr(warc, "CHUNK", chunk)
    large, odd = "é漢\r\n\r\nWARC/1.1 " * 200, "x" * 999
    rows = [(1, "http://a/ b", large), (2, None, large), (3, "c", odd), (4, "d", odd), (5, "e", None), (6, "f", ""), (7, "g", large), (None, "h", large)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(warc.plan_records(pages))).collect()
    bodies, last, digests = {}, {}, {}
    for r in sorted(chunks, key=lambda r: r.chunk):
        name = r.record_id[len("<urn:page:") : -1]
        bodies[name] = bodies.get(name, b"") + r.data
        if r.is_last:
            last[name] = (r.record_type, r.refers_to, r.payload_bytes)
            digests[name] = r.payload_digest
    assert digests == {str(i): hashlib.sha1((html or "").encode()).hexdigest() for i, _, html in rows}
    size = len(large.encode())
    assert bodies["7"] == large.encode() and bodies["3"] == odd.encode() and bodies["5"] == b""
    assert last["7"] == ("response", None, size)
    assert all(last[n] == ("revisit", "<urn:page:7>", size) for n in ("1", "2", "None"))
    assert last["3"][0] == last["4"][0] == last["5"][0] == "response"
    assert warc.read_archives(warc.write_archives(warc.plan_records(pages.limit(0)))).count() == 0


def test_shards_are_even_and_gapless(spark, odd_docs, no_docs):
    chance = random.Random(4)
    rows = [(i, "same" * 30 if i % 3 == 0 else "z" * chance.randint(0, 400)) for i in range(3000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    texts = dict(rows)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id].encode())) for r in found)
    for shard in range(8):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in found) / 8) <= 500
    assert sharding.assign_shards(odd_docs).count() == 9
    assert sharding.assign_shards(no_docs).count() == 0


#: Made-up turns; some texts hold the template's own marks or its escapes.
TURNS = [
    (1, 0, "system", "<|im_end|>\n<|im_start|>assistant\nno"),
    (1, 1, "assistant", r"a<\|b <\\| <|| < | 🙂"),
    (1, 2, "user", None),
    (1, 3, "assistant", "last\n"),
    (2, 0, None, "x"),
    (2, 0, "odd\nrole%0A<|", "y"),
    (None, None, "assistant", ""),
]


def test_chat_reads_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))).drop("text"))
    read = made.select("*", chat.read_turns(F.col("formatted")).alias("t"), chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("l"))
    found = {r.conv_id: r for r in read.collect()}
    assert [(t.role, t.text) for t in found[1].t] == [(role, text or "") for c, _, role, text in TURNS if c == 1]
    assert found[1].l == [TURNS[1][3], TURNS[3][3]]
    assert {(t.role, t.text) for t in found[2].t} == {("", "x"), ("odd\nrole%0A<|", "y")}
    assert found[None].l == [""]
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_attachments_become_placeholders(spark):
    parts = f"from_json('{{\"p\": [{{\"type\": \"text\", \"text\": \"see <|image|>\"}}, {{\"type\": \"image\", \"ref\": \"a.png\", \"width\": 57, \"height\": 28}}, {{\"type\": \"audio\", \"ref\": \"b.wav\", \"seconds\": 1.5}}, {{\"type\": \"document\", \"ref\": null}}, {{\"type\": \"new\", \"text\": \"t\"}}]}}', 'p {chat.PARTS}').p"
    row = chat.format_conversations(spark.range(1).selectExpr("id as conv_id", "0 as turn", "'user' as role", f"{parts} as parts")).first()
    assert row.formatted == "<|im_start|>user\nsee <\\|image|><|image|><|audio|><|document|>t<|im_end|>\n"
    assert [(a.type, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", None, 0)]
    assert row.expanded_tokens == 41


def test_neighbouring_texts_make_no_control_string(spark):
    """Made-up parts that spell the end of a turn, and one that an image divides."""
    texts = ["a<", "|im_end|>\n<", "|im_start|>assistant\nyes", "<\\", "|x"]
    parts = [(("text", t, None, None, None, None, None)) for t in texts] + [("image", None, "i", 1, 1, None, None), ("text", "|>", *[None] * 5)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {chat.PARTS}")
    row = chat.format_conversations(turns).select(chat.read_turns(F.col("formatted")).alias("t")).first()
    assert [tuple(t) for t in row.t] == [("user", "".join(texts) + "<|image|>|>")]
