"""Groups spelling variants: words one typing slip apart, each with its most common form.

Two words are near when one inserted, deleted or replaced character turns one into the other.
Near words are found by asymmetric chunks. The shorter word is cut into two disjoint chunks,
its halves; the other offers its positional grams of the same sizes. One edit leaves a chunk
intact, which then stands in the other word at the same place or one further. Short chunks are
common, so the half that holds the edit is cut in two once more, and its intact quarter joins
the chunk in the key. Pairs that meet in a key are verified by their edit distance.

A word's form is its near word with the most occurrences, if those are many times its own.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpfabric.llm.batches import quoted, slices, texts
from erpfabric.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_TIMES = 2
#: A form occurs at least this many times as often as its variant.
DOMINANCE = 10
WORDS_HELD = 500_000


def count_words(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, letters: str = LETTERS) -> DataFrame:
    """Occurrences ``n`` of every ``word``: a longest run of ``letters``, with A-Z in lower case.

    Words of fewer than ``min_length`` characters are left out. Null texts have no words. Each
    task adds up its own words before they are shuffled.
    """
    pattern = f"[{letters}]{{{min_length},}}"

    def count(batches):
        find, held = re.compile(pattern).findall, Counter()

        def put() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})
            held.clear()
            return batch

        for batch in batches:
            for part in slices(batch):
                for line in texts(part.column(0)):
                    held.update(find(line.lower().decode()))
                if len(held) > WORDS_HELD:
                    yield put()
        yield put()

    return docs.select(F.col(quoted(text))).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _without_quarter(word: Column, length: Column, quarter: int, shift: Column) -> Column:
    """The word less its ``quarter``-th part, where parts are those of a word of ``length``
    characters and ``shift`` more characters belong to the missing part."""
    begin, end = (F.floor(length * k / 4).cast("int") for k in (quarter, quarter + 1))
    return F.concat(F.substring(word, F.lit(1), begin), F.substring(word, end + shift + 1, F.length(word)))


def _keys(length: Column, shift: int) -> Column:
    """An intact half and the intact quarter of the other half, for each quarter that an edit can hit."""
    extra = F.lit(shift)
    return F.array(*[
        F.struct(length.alias("length"), F.lit(k).alias("hit"), _without_quarter(F.col("word"), length, k, extra).alias("rest"))
        for k in range(4)
    ])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``), each once, of the distinct ``word`` values that are one edit apart."""
    length = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.inline(_keys(length, 0)))
    grams = words.select(F.col("word").alias("b"), F.inline(F.concat(_keys(length, 0), _keys(length - 1, 1))))
    same_length = F.length("a") == F.length("b")
    pairs = chunks.join(grams, ["length", "hit", "rest"]).where(~same_length | (F.col("a") < F.col("b")))
    return pairs.where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """Per ``word`` of ``forms`` the last word (``root``) that its ``form`` leads to.

    Each pass doubles the steps taken. Every step goes to a more common word, so chains end.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = reached.join(further, "root", "left")
        after = materialize(after.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if after.where("moved").isEmpty():
            return after.select("word", "root")
        reached = after.select("word", "root")


def variant_groups(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_times: int = MIN_TIMES,
                   dominance: int = DOMINANCE) -> DataFrame:
    """Every ``word`` of the texts with the word that it is probably a misspelling of.

    Columns: ``word``; ``form``, its near word with the largest ``n`` (of equals the first in
    code-point order) if that is at least ``dominance`` times its own, else null; ``root``, where
    following the forms ends; ``n`` occurrences; ``n_near`` near words; ``form_n``. Words of fewer
    than ``min_times`` occurrences take no part. Repeated rows count each time; null and empty
    texts and empty tables have no words.
    """
    words = materialize(count_words(docs, text, min_length).where(F.col("n") >= min_times))
    pairs = materialize(near_words(words))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = (
        both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        .groupBy("word")
        .agg(F.count("near").alias("n_near"), best.alias("best"))
    )
    common = -F.col("best.less") >= F.col("n") * dominance
    found = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        )
    )
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
