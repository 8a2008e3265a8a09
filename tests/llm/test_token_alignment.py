"""Token alignment against aligning whole texts one by one, on texts made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from shiptally.llm import bpe, token_alignment


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _whole(text, a, a_bytes, b):
    """Groups of token numbers and ids of one text."""
    if not text:
        return None
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    pieces = [b.id_to_piece(i) for i in ids_b]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces, strict=True)]
    want = (" " + text).encode()
    if b"".join(a_bytes(i) for i in ids_a) != want or b"".join(bytes_b) != want:
        return None
    end_a = np.cumsum([len(a_bytes(i)) for i in ids_a])
    end_b = np.cumsum([len(x) for x in bytes_b])
    links, groups, i0, j0 = [], [], 0, 0
    for end in sorted(set(end_a.tolist()) & set(end_b.tolist())):
        i, j = np.searchsorted(end_a, end) + 1, np.searchsorted(end_b, end) + 1
        groups.append((ids_a[i0:i], ids_b[j0:j]))
        i0, j0 = i, j
    starts_a, starts_b = np.r_[0, end_a[:-1]], np.r_[0, end_b[:-1]]
    for i, x in enumerate(ids_a):
        for j in np.flatnonzero((starts_b < end_a[i]) & (end_b > starts_a[i])):
            links.append((x, ids_b[j]))
    return ids_a, ids_b, groups, links


def _texts():
    rng = random.Random(2)
    words = "the über-great naïve 12,345 don't tokenisation <|endoftext|> </s> x== 中文 é́ fin.\nNew \t tab  two   three".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    return [*texts, texts[0], None, "", " ", "a", " leading", "trailing ", "a▁b c", "x" * 3000, "tab\tonly\r\n", "  nbsp", "word " * 20_000]


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_whole_texts(spark, paths, monkeypatch, small):
    if small:
        # Many vectors, several passes and a short memory.
        monkeypatch.setattr(token_alignment, "VECTOR_PAIRS", 20)
        monkeypatch.setattr(token_alignment, "HELD_PAIRS", 60)
        monkeypatch.setattr(token_alignment, "FAN", 2)
    a, b = tokenizers.Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    with open(paths[0], "rb") as f:
        known = bpe.Vocabulary(f.read())
    texts = _texts()
    found = [_whole(t, a, lambda i: known.decode(np.array([i], "<u4").tobytes()), b) for t in texts]
    count = Counter(link for f in found if f for link in f[3])
    highest = defaultdict(int)
    for (_, y), n in count.items():
        highest[y] = max(highest[y], n)
    want = Counter()
    for i, f in enumerate(found):
        row = (i, 0, 0, 0, 0, 0, 0, "")
        if f:
            groups = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in f[2])
            row = (i, len(f[0]), len(f[1]), len(f[2]), len(f[3]),
                   sum(count[k] == highest[k[1]] for k in f[3]), sum(count[k] for k in f[3]), groups)
        want[row] += 1
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(5)
    got = token_alignment.align_tokens(table, *paths, "doc_id")
    assert Counter(tuple(r) for r in got.collect()) == want


def test_no_documents(spark, paths):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(empty, *paths, "doc_id").count() == 0


def test_perfect_hash_fills_every_place():
    keys = np.random.default_rng(1).permutation(np.unique(np.random.default_rng(0).integers(0, 1 << 48, 20_000)))
    found = token_alignment.PerfectHash(keys)
    assert sorted(found.places(keys)) == list(range(len(keys)))
    assert found.places(np.arange(50)).max() < len(keys)
