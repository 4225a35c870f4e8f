"""Token alignment against a comparison of all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

from erpfabric.llm import alignment
from llm_texts import prose

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def tokens(text: str) -> tuple[list, list]:
    """(id, bytes) of both libraries' tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    back = alignment.byte_characters()
    first = [(i, bytes(back[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    second = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        second.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    return first, second


def by_all_pairs(texts: list[str | None]) -> list[tuple]:
    found, held = [], Counter()
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        if not text or any(b"".join(x for _, x in side) != b" " + text.encode() for side in (a, b)):
            found.append(None)
            continue
        ends = [[0, *accumulate(len(x) for _, x in side)] for side in (a, b)]
        links = [
            (a[i][0], b[j][0])
            for i in range(len(a)) for j in range(len(b))
            if ends[0][i] < ends[1][j + 1] and ends[1][j] < ends[0][i + 1]
        ]
        cuts, groups = sorted(set(ends[0]) & set(ends[1])), []
        for begin, end in zip(cuts, cuts[1:]):
            groups.append("|".join(
                ",".join(str(i) for (i, _), at in zip(side, e[1:]) if begin < at <= end) for side, e in zip((a, b), ends)
            ))
        held.update(set(links))
        found.append((len(a), len(b), groups, links))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return sorted(
        (0,) * 6 + ("",) if x is None else (
            x[0], x[1], len(x[2]), len(x[3]), sum(held[p] == most[p[0]] for p in x[3]), sum(held[p] for p in x[3]),
            hashlib.sha256(";".join(x[2]).encode()).hexdigest(),
        )
        for x in found
    )


def test_matches_a_comparison_of_all_pairs(spark):
    texts = [prose(i, 80) for i in range(12)] + [
        "It's the cats' 1234.5678 prices,\n\n\tetc.   and  more...  ", "Ünïcode — 漢字 🙂 ​ x", " leading", "\n", " ", "a ▁ mark",
        "<|endoftext|> </s> is plain text", "the the the the", None, "", prose(0, 80),
    ]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = alignment.align(df)
    assert sorted(tuple(r) for r in got.select(COLUMNS).collect()) == by_all_pairs(texts)
    assert sorted(r.doc_id for r in got.collect()) == list(range(len(texts)))


def test_odd_rows(spark, odd_docs, no_docs):
    got = alignment.align(odd_docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in odd_docs.collect())
    assert all((r.n_links == 0) == (r.groups_sha256 == "") for r in got)
    assert alignment.align(no_docs).count() == 0
