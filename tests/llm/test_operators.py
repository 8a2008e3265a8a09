"""Corpus operators against brute force on small texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shiptally.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    substring_dedup,
    token_shards,
    url_filter,
    words,
)
from shiptally.llm.storage import chosen_documents

SCHEMA = "doc_id long, text string, lang string, source string, anchor string, copies int"


def _words(rng, n):
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(900))
            for _ in range(n)]


def _corpus():
    """Copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    passage = _words(rng, 60)
    texts = [" ".join(_words(rng, rng.randrange(40, 200))) for _ in range(30)]
    texts += [" ".join(_words(rng, 30) + passage + _words(rng, 20)) for _ in range(6)]
    texts += [texts[0], texts[0].replace(" ", "\n"), " ".join(texts[1].split()[:-1] + ["changed"])]
    texts += [None, "", " \t\n", "one", "café \U0001f600  x y 　 z<|endoftext|> end  ", "a " * 30_000,
              "first line\nsecond line\nthird line\nown", "x\nfirst line\nsecond line\nthird line"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, "k", i) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "a row without an id", None, None, None, None)]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(_corpus(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _split(text):
    return (text or "").encode().split()


def test_repeated_passages_are_cut_exactly(corpus, empty):
    window, texts = 12, [(r[0], _split(r[1])) for r in _corpus()]
    seen = Counter(tuple(w[i:i + window]) for _, w in texts for i in range(len(w) - window + 1))
    want = Counter()
    for doc_id, w in texts:
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(window)}
        want[doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()] += 1
    got = substring_dedup.remove_repeats(corpus, window=window, seed=5)
    assert Counter(tuple(r)[:4] for r in got.collect()) == want
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_texts_without_a_doc_id_are_told_apart(spark):
    rng = random.Random(7)
    passage = " ".join(_words(rng, 12))
    texts = [f"{passage} own{i}" if i % 2 else f"own{i} " + " ".join(_words(rng, 14)) for i in range(1500)]
    table = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    got = Counter(r.kept_text for r in substring_dedup.remove_repeats(table, window=12, seed=5).collect())
    assert got == Counter(f"own{i}" if i % 2 else t for i, t in enumerate(texts))


def test_exact_copies(corpus, empty):
    groups = defaultdict(list)
    for r in _corpus():
        text = r[1] or ""
        groups[text.encode().translate(None, b" \t\n\r\x0b\x0c")].append((-len(text), r[0] is None, r[0]))
    want = Counter()
    for text, rows in groups.items():
        best = min(rows)[2]
        want.update((r[2], best, len(rows), r[2] == best, hashlib.sha256(text).hexdigest()) for r in rows)
    found = exact_dedup.find_copies(corpus)
    assert Counter(tuple(r)[:5] for r in found.collect()) == want
    kept = chosen_documents(corpus, found.filter("kept"))
    assert kept.columns == corpus.columns and kept.count() == len(groups)
    assert exact_dedup.find_copies(empty).count() == 0


def test_texts_known_from_earlier_data_stay_away(spark):
    schema = "doc_id long, text string"
    earlier = spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, "c")], schema)
    index = exact_dedup.build_index(exact_dedup.winners(exact_dedup.digests(earlier)))
    new = spark.createDataFrame([(10, "ab"), (11, "d"), (12, "d "), (13, "e"), (14, None)], schema)
    got = {r.doc_id: tuple(r)[1:4] for r in exact_dedup.find_copies(new, index).collect()}
    assert got == {10: (2, 2, False), 11: (12, 2, False), 12: (12, 2, True), 13: (13, 1, True), 14: (14, 1, True)}


def test_one_document_of_a_group_stays_when_doc_ids_are_null_or_repeated(spark):
    page = _words(random.Random(9), 100)
    other = [w + "x" for w in page]
    near = [(None, " ".join([*page[:-1], f"end{i}"])) for i in range(4)] + [(7, " ".join([*other[:-1], f"end{i}"])) for i in range(4)]
    found = near_dedup.find_near_copies(spark.createDataFrame(near, "doc_id long, text string"))
    assert Counter(r.group_id for r in found.filter("kept").collect()) == {None: 1, 7: 1}
    exact = [(None, "a b"), (None, "a\nb"), (None, "a\tb"), (7, "c d"), (7, "c\nd"), (7, "c\td"), (8, "c  d e")]
    found = exact_dedup.find_copies(spark.createDataFrame(exact, "doc_id long, text string"))
    assert Counter(r.keep_id for r in found.filter("kept").collect()) == {None: 1, 7: 1, 8: 1}


def test_perfect_hash_fills_every_slot_and_rejects_strangers():
    keys = np.frombuffer(b"".join(hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(5000)), np.uint8)
    for n in (1, 2, 3, 700, 5000):
        own = keys.reshape(-1, 32)[:n]
        slots = exact_dedup._slots(own, exact_dedup.perfect_hash(own), n)
        assert sorted(slots) == list(range(n))


def test_unknown_digests_have_no_winner(spark):
    digests = [(hashlib.sha256(bytes([i])).digest(), i, 2) for i in range(20)]
    table = spark.createDataFrame(digests, "digest binary, keep_id long, group_size long")
    index, n = exact_dedup.build_index(table.filter("keep_id < 12"))
    got = {r.keep_id for r in exact_dedup.look_up(table.select("digest"), index, n).collect()}
    assert got == {*range(12), None}


def test_lookups_are_dealt_over_groups_of_bounded_size(spark, monkeypatch):
    find = exact_dedup._find

    def bounded(asked, index):
        assert len(asked) < 200
        return find(asked, index)

    monkeypatch.setattr(exact_dedup, "_find", bounded)
    monkeypatch.setattr(exact_dedup, "BUCKET_KEYS", 100)
    digests = [(hashlib.sha256(str(i).encode()).digest(), i, 2) for i in range(1000)]
    table = spark.createDataFrame(digests, "digest binary, keep_id long, group_size long")
    index, n = exact_dedup.build_index(table.filter("keep_id < 12"))
    got = Counter(r.keep_id for r in exact_dedup.look_up(table.select("digest"), index, n).collect())
    assert got == {None: 988} | dict.fromkeys(range(12), 1)


def test_near_copies(corpus, empty):
    got = {(r.doc_id, r.group_id) for r in near_dedup.find_near_copies(corpus).collect()}
    groups = defaultdict(set)
    for doc_id, group in got:
        groups[group].add(doc_id)
    assert groups[0] == {0, 36, 37} and groups[1] == {1, 38} and groups[39] == {39, 40, 41}
    assert all(len(g) == 1 for k, g in groups.items() if k not in (0, 1, 39))
    assert near_dedup.find_near_copies(empty).count() == 0


def test_near_copies_of_a_text_that_is_missing(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 40)
    rng = random.Random(8)
    page, texts = _words(rng, 200), []
    for _ in range(240):
        own = list(page)
        for at in rng.sample(range(0, 200, 4), 3):
            own[at] = f"own{rng.random()}"
        texts.append(own)
    ids = [near_dedup.shingles(next(words.blocks(pa.array([" ".join(t)]))).hashes()) for t in texts]
    group = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            common = near_dedup.common_in_order(ids[a], ids[b], 0.8)
            if common >= 0.8 * (len(ids[a]) + len(ids[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_dedup.find_near_copies(table).collect()}
    assert 1 < len(set(group)) < 200
    assert [got[i] for i in range(len(ids))] == group


def test_shared_shingles_are_counted_for_all_pairs(monkeypatch):
    rng = np.random.default_rng(4)
    texts = [rng.choice(300, rng.integers(1, 200), replace=False).astype(np.uint64) for _ in range(50)]
    want = [[len(np.intersect1d(a, b)) if a is not b else 0 for b in texts] for a in texts]
    for rare in (1, 16, 64):
        monkeypatch.setattr(near_dedup, "_RARE", rare)
        got = near_dedup.shared_shingles(texts)
        np.fill_diagonal(got, 0)
        assert (got == want).all()


def test_shingle_order_counts():
    a = np.arange(100, dtype=np.uint64)
    assert near_dedup.common_in_order(a, np.roll(a, 50), 0.1) == 50
    assert near_dedup.common_in_order(a, np.delete(a, [3, 60]), 0.8) == 98


def test_mix_meets_targets(corpus, empty):
    rows = mixing.mix(corpus, [5.0, 2.0, 1.0]).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((r[0], len(_split(r[1]))) for r in _corpus())
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixing.mix(corpus, [5.0, 2.0, 1.0]).collect()))
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(r.taken <= 3 * r.size and r.target <= 3 * r.source_size for r in rows)
    drawn = mixing.draw_documents(corpus, [5.0, 2.0, 1.0])
    assert drawn.columns == corpus.columns and drawn.count() == sum(r.copies for r in rows)
    assert mixing.mix(empty, [1.0]).count() == 0


def test_sources_come_near_their_targets_and_long_documents_more_often(spark):
    rng = random.Random(4)
    texts = [(i, "abc"[i % 3], "w " * (5 if rng.random() < 0.5 else 50)) for i in range(3000)]
    rows = mixing.mix(spark.createDataFrame(texts, "doc_id long, source string, text string"), [5.0, 2.0, 1.0]).collect()
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=50)
        long, short = ([r.copies for r in own if r.size == size] for size in (50, 5))
        assert sum(long) / len(long) > sum(short) / len(short) + 0.1


def test_targets_share_out_what_is_over_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10, 5.0), ("b", 50, 2.0), ("c", 40, 1.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.targets(sizes).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 140 / 3, "c": 70 / 3})


def test_tokens_equal_the_reference_tokenizer_and_decode_back(corpus, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    want = Counter()
    for r in _corpus():
        ids = plain.encode(r[1] or "", add_special_tokens=False).ids
        want[r[0], np.array(ids, "<u4").tobytes(), r[1] or ""] += 1
    got = bpe.decode(bpe.encode(corpus, path, "doc_id"), path)
    assert Counter((r.doc_id, bytes(r.token_ids), r.decoded) for r in got.select("doc_id", "token_ids", "decoded").collect()) == want
    assert bpe.encode(empty, path, "doc_id").count() == 0


def test_shards_hold_every_token_once_in_a_permuted_order(spark, corpus, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = token_shards.write_shards(corpus, str(tmp_path / "s"), path, length=64, shard_records=16).collect()
    assert sorted(r.slot for r in out) == list(range(len(out)))
    held = Counter(t for r in out for t in np.frombuffer(r.tokens, "<u2").tolist())
    texts = bpe.encode(corpus, path, "doc_id").collect()
    want = Counter(t for r in texts for t in np.frombuffer(r.token_ids, "<u4").tolist())
    want[50256] += len(texts)
    assert {k: v for k, v in held.items() if k != 50256} == {k: v for k, v in want.items() if k != 50256}
    assert 0 <= held[50256] - want[50256] < 64
    later = token_shards.read_shards(spark, str(tmp_path / "s"), 64, 16, from_slot=20).collect()
    assert {r.slot for r in later} == set(range(20, len(out)))


def test_records_in_stream_order_are_the_encoded_texts(spark, corpus, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made up: a text that is encoded in several parts.
    long = " ".join(_words(random.Random(8), 260_000))
    assert len(long) > 2 * token_shards.PART_BYTES
    table = corpus.select("doc_id", "text").unionByName(
        spark.createDataFrame([(900, long)], "doc_id long, text string")).coalesce(1)
    out = {r.slot: r.tokens for r in token_shards.write_shards(table, str(tmp_path / "s"), path, length=64).collect()}
    order = token_shards.permuted(np.arange(len(out)), len(out), 0).tolist()
    got = np.frombuffer(b"".join(out[i] for i in order), "<u2")
    texts = bpe.encode(table, path, "doc_id").collect()
    want = np.concatenate([np.append(np.frombuffer(r.token_ids, "<u4"), 50256) for r in texts])
    assert (got[:len(want)] == want).all() and (got[len(want):] == 50256).all() and len(got) - len(want) < 64


def test_shards_of_nothing_and_of_wide_ids(empty, corpus, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_shards.write_shards(empty, str(tmp_path / "e"), path).count() == 0
    with pytest.raises(ValueError, match="16 bits"):
        token_shards.write_shards(corpus, str(tmp_path / "w"), path, end_token=70_000)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation(size):
    assert sorted(token_shards.permuted(np.arange(size), size, 7)) == list(range(size))


def test_later_copies_of_line_runs_go(corpus, empty):
    got = {(r.doc_id, r.n_removed, r.kept_text) for r in line_dedup.remove_repeated_lines(corpus).collect()}
    assert (45, 0, "first line\nsecond line\nthird line\nown") in got and (46, 3, "x") in got
    assert (39, 0, "") in got and sum(n > 0 for _, n, _ in got) == 1
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_later_copies_of_long_lines_go_however_few(spark):
    rng = random.Random(6)
    long, half, other = (" ".join(_words(rng, n)) for n in (50, 25, 26))
    texts = [f"{long}\nstock line", f"own\n\n{long}", f"stock line\n{half}\n{other}\nx", f"y\n{half}\n{other}", half, long]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [texts[0], "own\n", texts[2], "y", half, ""]
    got = {r.doc_id: r.kept_text for r in line_dedup.remove_repeated_lines(table, 3, 50).collect()}
    assert [got[i] for i in range(len(texts))] == want
    # Three shared lines that have 50 words only together, where a run needs five lines otherwise.
    parts = "\n".join(" ".join(_words(rng, n)) for n in (10, 15, 25))
    table = spark.createDataFrame([(0, f"a\n{parts}"), (1, f"{parts}\nb")], "doc_id long, text string")
    got = {r.doc_id: r.kept_text for r in line_dedup.remove_repeated_lines(table, 5, 50).collect()}
    assert got == {0: f"a\n{parts}", 1: "b"}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = np.repeat(centres, 12, axis=0) + rng.standard_normal((144, 16)) * 0.15
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0),
             (204, rows[0][1], None), (205, [None] + rows[0][1][1:], 0), (206, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(table).collect()}
    assert len(got) == len(rows)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(201, 207))
    known = {i: (np.array(v), label) for i, v, label in rows if i < 201}
    links = found = 0
    for i, (v, label) in known.items():
        near = {j for j, (w, other) in known.items() if i != j and label == other
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93}
        assert got[i].n_links <= len(near)
        links, found = links + len(near), found + got[i].n_links
        assert got[i].component_id <= i and got[i].kept == (got[i].component_id == i)
    assert links > 300 and found >= 0.97 * links
    assert got[200].component_id == got[0].component_id == 0


def test_vectors_that_repeat_an_id_count_on_their_own(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.01], 0), (3, [1.0, 0.02], 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, id string")
    got = Counter(tuple(r) for r in embedding_dedup.link_vectors(table).collect())
    assert got == Counter([(1, 2, 1, True), (1, 0, 1, True), (2, 2, 1, False), (3, 2, 1, False)])
    assert embedding_dedup.link_vectors(table.limit(0)).count() == 0


def test_more_vectors_get_more_planes_and_tables():
    assert embedding_dedup.hash_sizes(100, 0.93) == (12, 24)
    sizes = [embedding_dedup.hash_sizes(1 << n, 0.93) for n in range(14, 30)]
    assert sizes == sorted(sizes) and all((1 << n) / (1 << planes) <= 4 for n, (planes, _) in enumerate(sizes, 14))


def test_urls_without_examples_long_or_missing(spark):
    rules = [("org", "/", "allow")]
    pages = spark.createDataFrame([(1, "http://a.org/" + "x" * 200_000, 0), (2, "http://b.com/", 0), (None, None, 0)],
                                  "page_id long, url string, score int")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[1] == ("org/", "allow") and got[2][0] is None and set(got) == {1, 2, None}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_urls(spark):
    rules = [("org", "/", "allow"), ("a.org", "/es/", "block"), ("com", "/good/", "allow"), ("com", "/bad/", "block")]
    rows = [(1, "http://WWW.A.org/es/x?q"), (2, "http://a.org/es"), (3, "https://b.com/bad/1#t"), (4, "nothing"), (5, None),
            (6, "http://xorg/"), (7, "http://b.com?x=://c.org/")]
    rows += [(100 + i, f"http://h{i}.com/{'good' if i % 2 else 'bad'}/{i}") for i in range(60)]
    rows += [(200, "http://h.net/good/7"), (201, "http://h.net/bad/7")]
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows)
    assert got[1] == ("www.a.org", "/es/x", "a.org/es/", "block") and got[2] == ("a.org", "/es", "org/", "allow")
    assert got[3][2:] == ("com/bad/", "block") and got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][:3] == ("xorg", "/", None) and got[7][:2] == ("b.com", "")
    assert got[200][2:] == (None, "allow") and got[201][2:] == (None, "block")


def test_quality_agrees_with_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_documents(documents, sample=1000).join(labels, "doc_id").select("accepted", "quality").collect()
    good = [r.accepted for r in judged if r.quality == 1]
    bad = [r.accepted for r in judged if r.quality == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_quality_of_odd_rows(corpus, empty):
    judged = quality.judge_documents(corpus)
    assert judged.count() == len(_corpus())
    assert {r.doc_id for r in judged.filter("text is null or trim(text) = ''").filter("accepted").collect()} == set()
    assert quality.accept_documents(empty).count() == 0
