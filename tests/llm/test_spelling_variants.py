"""Spelling variants against comparing all words with each other, on texts made up for the tests."""

import random
import re
from collections import Counter

from shiptally.llm import spelling_variants as variants


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _variants(n):
    out = {}
    for word in n:
        near = [w for w in n if _near(word, w)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        out[word] = (best if best and n[best] >= 2 * n[word] else None, len(near))
    rows = set()
    for word, (form, count) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows.add((word, form, root, n[word], count, n[form] if form else None))
    return rows


def _typed(rng, alphabet, n):
    words = set()
    while len(words) < n:
        word = "".join(rng.choice(alphabet) for _ in range(rng.randrange(5, 10)))
        words.add(word)
        for _ in range(3):
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice(alphabet) + word[i:],
                               word[:i] + rng.choice(alphabet) + word[i + 1:]])
            if len(word) >= 5:
                words.add(word)
    return sorted(words)


def test_groups_equal_comparing_all_words(spark):
    rng = random.Random(3)
    for alphabet in ("ab", "abcdefghé", "abcdefghijklmnopqrstuvwxyzßÿ"):
        n = {w: rng.choice([3, 4, 6, 9, 20, 50, 300]) for w in _typed(rng, alphabet, 250)}
        table = spark.createDataFrame(list(n.items()), "word string, n long")
        assert {tuple(r) for r in variants.group_variants(table).collect()} == _variants(n)


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "Hello étudesx " * 300), (None, "hello " * 5), (2, None), (3, ""), (4, "one hello"), (4, "one hello"),
            (5, "ÉTUDES abcdef-ghijkl Straße9 " * 3)]
    want = Counter(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in run) for _, text in rows for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    got = variants.count_words(variants.list_words(table)).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert variants.group_variants(variants.count_words(variants.list_words(empty))).count() == 0
