"""Rejects documents by simple rules whose cutoffs keep false rejections under a set rate.

Every document is measured (``MEASURES``) and a few shares follow from the measures
(``RULES``); a document goes when a share is over its cutoff. Cutoffs are chosen per stratum
(a language, say) on labelled documents. The cutoffs of all rules are tightened together, in
one fixed order from lax to strict (``SEQUENCE``). After each step the good documents that
any rule rejects are counted, and the exact binomial (Clopper-Pearson) bound tells whether
the true rate of false rejections can be above the limit. The first step at which it can
ends the sequence. As the order is fixed beforehand, every step may use the stratum's whole
error level; only the strata share it out (Bonferroni).

Laxer cutoffs than the last proven ones lose no more good documents, so each rule takes the
one among them that rejects most bad documents for the good ones lost, or none.

A stratum with too few labelled documents to prove anything gets no cutoff and keeps all.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpfabric.llm.batches import add_columns, quoted, texts
from erpfabric.session import materialize

WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words"]
SPACES, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
#: Cutoffs tried for every share.
GRID = [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
STRATA_SHARED = 10_000


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


#: Shares between 0 and 1; more is worse.
RULES = {
    "symbol_share": lambda: _share("n_symbols", "word_chars"),
    "dup_line_share": lambda: _share("n_dup_lines", "n_lines"),
    "repeat_share": lambda: _share("n_repeat_words", "n_words"),
    "same_word_share": lambda: F.when(F.col("n_words") >= 50, 1 - _share("n_distinct_words", "n_words")).otherwise(F.lit(0.0)),
}

#: Places on the grid by which a rule's cutoffs are tried before the same ones of other rules:
#: prose has few symbols, but its words and lines recur.
AHEAD = {"symbol_share": 5}
#: Rules and places on the grid in the order in which cutoffs are tightened.
SEQUENCE = sorted(((rule, i) for rule in RULES for i in range(len(GRID))), key=lambda step: -step[1] - AHEAD.get(step[0], 0))


def measure(text: bytes) -> tuple[int, ...]:
    """``MEASURES`` of a text; words stand between ASCII white space.

    A word counts as repeated if any window of ``WINDOW`` words around it occurs twice or
    more in the text. A line is a duplicate if it has a word and equals an earlier line.
    """
    words = text.split()
    n = len(words)
    chars = len(text.decode()) - (len(text) - len(text.translate(None, SPACES)))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [x for x in text.split(b"\n") if x.strip()]
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.uint64)
    repeated = 0
    if n > WINDOW and len(numbers) < n:
        # Words are numbered without gaps; two windows get one key only if all words are equal,
        # but for a chance of about one in 2^64.
        spread = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        spread ^= spread >> np.uint64(29)
        keys = np.zeros(n - WINDOW + 1, dtype=np.uint64)
        for i in range(WINDOW):
            keys = keys * np.uint64(0xD6E8FEB86659FD93) + spread[i : n - WINDOW + 1 + i]
        ranked = np.sort(keys)
        twice = ranked[1:][ranked[1:] == ranked[:-1]]
        if len(twice):
            begins = np.flatnonzero(np.isin(keys, twice))
            cover = np.bincount(begins, minlength=n + 1) - np.bincount(begins + WINDOW, minlength=n + 1)
            repeated = int((np.cumsum(cover) > 0).sum())
    return n, chars, symbols, len(lines) - len(set(lines)), repeated, len(lines), len(numbers)


def with_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds the ``MEASURES`` of every text (long); null and empty texts have zeros."""

    def start():
        return lambda column: list(zip(*map(measure, texts(column)), strict=True)) or [[] for _ in MEASURES]

    return add_columns(df, [text], ", ".join(f"{m} long" for m in MEASURES), start)


def base_failed() -> Column:
    """Fewer than 20 words, or more than 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def at_most(rejected: int, n: int, rate: float) -> float:
    """The chance of ``rejected`` or fewer among ``n`` if each has the chance ``rate``.

    The exact upper bound on the true rate is under ``rate`` where this is under the error
    level of the bound.
    """
    k = np.arange(rejected + 1)
    ways = math.lgamma(n + 1) - np.array([math.lgamma(x + 1) + math.lgamma(n - x + 1) for x in k.tolist()])
    return float(np.exp(ways + k * math.log(rate) + (n - k) * math.log1p(-rate)).sum())


def _cutoffs_below(share: Column) -> Column:
    return F.size(F.filter(F.array(*[F.lit(g) for g in GRID]), lambda g: share > g))


def fit_cutoffs(
    measured: DataFrame, good: str = "good", stratum: str = "lang", max_rate: float = 0.02, error: float = 0.05
) -> DataFrame:
    """Per ``stratum`` the ``cutoffs`` of all rules (map<string,double>), written once.

    ``measured`` has the measures of labelled documents and ``good`` (boolean; null rows are
    left out). With a confidence of 1 - ``error``, no stratum loses more than ``max_rate`` of
    its good documents that pass the base rules. A rule without a cutoff is missing from the map.
    """
    counts = materialize(
        measured.where(F.col(good).isNotNull())
        .where(~base_failed())
        .select(F.col(quoted(stratum)).alias("stratum"), F.col(good).alias("good"), *[_cutoffs_below(c()).alias(k) for k, c in RULES.items()])
        .groupBy("stratum", "good", *RULES)
        .count()
    )
    # Strata that could prove nothing even with the whole error level take no part of it.
    sizes = counts.where("good").groupBy("stratum").agg(F.sum("count").alias("n"))
    level = error / max(1, sizes.where(F.pow(F.lit(1 - max_rate), "n") <= error).count())

    def choose(group):
        import pandas as pd  # only these few tasks need it

        good, count = group.good.to_numpy(dtype=bool), group["count"].to_numpy()
        proven, rejected = {}, np.zeros(len(group), dtype=bool)
        for rule, i in SEQUENCE:
            rejected |= group[rule].to_numpy() > i
            if at_most(int(count[good & rejected].sum()), int(count[good].sum()), max_rate) > level:
                break
            proven[rule] = i
        cutoffs, gains, left = {}, np.where(good, -count, count), np.ones(len(group), dtype=bool)
        for rule, strictest in proven.items():
            places, best = group[rule].to_numpy(), 0
            for i in range(len(GRID) - 1, strictest - 1, -1):
                gain = int(gains[left & (places > i)].sum())
                if gain > best:
                    best, cutoffs[rule] = gain, GRID[i]
            if rule in cutoffs:
                left &= places <= GRID.index(cutoffs[rule])
        return pd.DataFrame({"stratum": group.stratum.iloc[:1], "cutoffs": [list(cutoffs.items())]})

    pairs = "stratum string, cutoffs array<struct<rule:string,cutoff:double>>"
    chosen = counts.withColumn("stratum", F.col("stratum").cast("string")).groupBy("stratum").applyInPandas(choose, pairs)
    return materialize(chosen.select("stratum", F.map_from_entries("cutoffs").alias("cutoffs")))


def with_verdicts(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Adds ``base_failed`` and ``kept``: no base failure and no share over its cutoff.

    The cutoffs are broadcast if there are few strata and joined by stratum otherwise. A
    document of a stratum without cutoffs is judged by the base rules alone.
    """
    small = cutoffs.limit(STRATA_SHARED + 1).count() <= STRATA_SHARED
    named = cutoffs.select(F.col("stratum").alias("rule_stratum"), F.col("cutoffs").alias("rule_cutoffs"))
    joined = measured.join(
        F.broadcast(named) if small else named, F.col(quoted(stratum)).cast("string").eqNullSafe(F.col("rule_stratum")), "left"
    )
    over = [F.coalesce(c() > F.col("rule_cutoffs").getItem(k), F.lit(False)) for k, c in RULES.items()]
    rejected = base_failed()
    for rule in over:
        rejected = rejected | rule
    return joined.withColumns({"base_failed": base_failed(), "kept": ~rejected}).drop("rule_stratum", "rule_cutoffs")


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """``docs`` with measures and verdicts, the cutoffs fitted on its labelled rows.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); an id with several labels is
    good if one of them is. Without usable labels only the base rules reject.
    """
    good = labels.groupBy(doc_id).agg((F.max("quality") == 1).alias("good")).where(f"`{doc_id}` is not null")
    small = with_measures(docs.select(doc_id, text, F.col(quoted(stratum)).cast("string").alias("stratum")), text).drop(text)
    cutoffs = fit_cutoffs(small.join(good, doc_id), "good", "stratum")
    return with_verdicts(with_measures(docs, text), cutoffs, stratum)
