from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from erpfabric.llm import sentencepiece_bpe, token_archive

#: Made up for the tests: control strings, odd spaces, marks and characters of many scripts.
PIECES = [" ", "  ", "▁", "\n", "\t", "a", "the", " the", "THE", "é", "é", "漢", "🙂", "12", "'s", ".", ",", "...", "<s>", "</s>", "\x00",
          "<|endoftext|>", "<|STARTOFTEXT|>", "İ", "Σ", " ", " ", "<0x0A>", "ing"]


def strings(n: int) -> list[str]:
    chance = random.Random(8)
    return ["".join(chance.choices(PIECES, k=chance.randint(0, 25))) for _ in range(n)] + ["a" * 3000, "", " "]


def test_pieces_equal_the_library(spark, odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    frame = spark.createDataFrame([(t,) for t in strings(2000)], "text string")
    encoded = sentencepiece_bpe.encode(frame, end=False)
    for row in sentencepiece_bpe.decode(encoded, "ids", "decoded").collect():
        assert row.ids == library.encode(row.text)
        assert row.decoded == library.decode(row.ids)
    both = sentencepiece_bpe.encode(frame.withColumn("own", F.col("text")), decoded="text", end=False).collect()
    assert all(row.text == library.decode(row.ids) and row.ids == library.encode(row.own) for row in both)
    assert sentencepiece_bpe.encode(odd_docs).where("text is null").first().ids == [2]
    assert sentencepiece_bpe.encode(odd_docs).count() == 9
    assert sentencepiece_bpe.encode(no_docs).count() == 0


def test_decoded_texts_are_held_against_the_library():
    """Made-up ids: a cut character, a byte piece for a space, a control piece first."""
    vocabulary = sentencepiece_bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    word, byte = vocabulary.ids[sentencepiece_bpe.SPACE + "the"], vocabulary.byte_ids.tolist()
    ids = [[word, byte[0xE2], byte[0x96]], [byte[0x20], word], [vocabulary.end_id, word], [], [word, word, vocabulary.end_id]]
    assert sentencepiece_bpe.decode_texts(vocabulary, ids, check=False) == [vocabulary.library.decode(x) for x in ids]
    vocabulary.bytes_of[word] = b" teh"
    with pytest.raises(ValueError, match="otherwise than by the library"):
        sentencepiece_bpe.decode_texts(vocabulary, ids)


def test_table_round_trip():
    chance = np.random.default_rng(1)
    for n in (0, 1, 4095, 4096, 50_000):
        ids = np.minimum(chance.zipf(1.3, n), 40_000).astype(np.int64)
        table = token_archive.Table.of_counts(np.bincount(ids, minlength=1))
        if n:
            assert table.frequencies.sum() == 1 << token_archive.TABLE_BITS
        assert np.array_equal(table.decode(*table.encode(ids), n), ids)


def read(tokens, doc_id="doc_id"):
    archive = token_archive.write_archive(tokens, doc_id)
    return token_archive.read_archive(archive, lambda ids: (ids.tolist(),), "ids array<long>")


def test_archive_returns_the_library_ids(spark, monkeypatch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = strings(1500)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").orderBy(F.rand(1))
    start = 0
    for row in read(token_archive.tokenize(frame)).orderBy("doc_id").collect():
        ids = [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)


def test_archive_of_odd_rows(odd_docs, no_docs):
    rows = read(token_archive.tokenize(odd_docs)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 1, 2, 3, 4, 5, 6, 7]
    assert rows[5].ids == [1]
    assert read(token_archive.tokenize(no_docs)).count() == 0


def test_short_words_merge_as_by_a_heap_each():
    vocabulary = sentencepiece_bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    chance = random.Random(5)
    marks = sentencepiece_bpe.SPACE + "aaeinorstdlhé.,'-0123ßж漢\U0001f642\x00\n"
    made_up = {"".join(chance.choices(marks, k=chance.randint(1, 40))) for _ in range(3000)}
    found = sentencepiece_bpe.encode_words(vocabulary, sorted(made_up))
    for word in made_up:
        assert np.frombuffer(found[word], dtype="<i4").tolist() == sentencepiece_bpe.encode_word(vocabulary, word)


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="vocabularies"):
        token_archive.Words(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
