"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from erpfabric.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(texts: list[str | None]) -> dict:
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), x or "") for x in texts]
    n = Counter(w for x in lower for w in re.findall("[A-Za-zÀ-ÿ]+", x) if len(w) >= 7)
    n = {w: k for w, k in n.items() if k >= 2}
    near = {w: sorted(x for x in n if one_edit(w, x)) for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def rows(df) -> dict:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def slips(word: str, chance: random.Random) -> str:
    at, letter = chance.randrange(len(word)), chance.choice("abé")
    return chance.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def test_matches_a_comparison_of_all_pairs(spark):
    """Made-up words and slips of slips, so that forms make chains."""
    chance = random.Random(5)
    lines = []
    for _ in range(40):
        word = "".join(chance.choices("abcdeé", k=chance.randint(7, 12)))
        once = slips(word, chance)
        lines += [word] * 300 + [once] * 25 + [slips(once, chance)] * 2 + [slips(word, chance)] * 2 + [word.upper()]
    chance.shuffle(lines)
    texts = [" ".join(lines[i : i + 50]) for i in range(0, len(lines), 50)] + [None, "", "aBCDEFGH÷x 12"]
    expected = by_all_pairs(texts)
    assert any(v[1] != v[0] and v[0] for v in expected.values()), "no chain of forms"
    got = rows(spelling.variant_groups(spark.createDataFrame([(x,) for x in texts], "text string").repartition(4)))
    assert got == expected


def test_an_edit_at_every_place_is_found(spark):
    word = "abcdefghi"
    others = {word[:i] + word[i + 1 :] for i in range(9)} | {word[:i] + "x" + word[i:] for i in range(10)}
    others |= {word[:i] + "x" + word[i + 1 :] for i in range(9)}
    pairs = spelling.near_words(spark.createDataFrame([(w,) for w in [word, *others]], "word string")).collect()
    assert {a if b == word else b for a, b in pairs if word in (a, b)} == others
    assert len({frozenset(p) for p in pairs}) == len(pairs)


def test_odd_rows(spark, odd_docs, no_docs):
    got = rows(spelling.variant_groups(odd_docs))
    assert got == by_all_pairs([r.text for r in odd_docs.collect()]) and got
    assert spelling.variant_groups(no_docs).count() == 0
