"""Byte-level BPE encoding that reuses the encoding of text chunks seen before.

A rolling hash over the bytes cuts texts into chunks where their content says so, so a
passage that several documents share gives the same chunks in each. A task encodes a
chunk once and keeps its tokens in a table of bounded size.

A cut may fall inside a word, where the tokens of both chunks would be wrong. Around
each cut the text is therefore encoded again between the nearest places on either
side at which every encoding has a token boundary: before a space with a visible
character behind it. There the repaired joint and the chunks agree exactly, whatever
stands around them. A chunk without such a place becomes part of the joint.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiptally.llm import words
from shiptally.llm.storage import per_batch

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bits of the rolling hash that are zero at a cut: chunks of 256 bytes on average.
CUT_BITS = 8
#: Bytes of chunks and tokens that a task keeps.
TABLE_BYTES = 48 << 20

_STEP = 0x9E3779B97F4A7C15
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3] = True


def _byte_values() -> dict[str, int]:
    """The character by which the vocabulary file writes each byte: itself where it is
    printable, else the next free character from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """A byte-level BPE vocabulary from a tokenizer's JSON file."""

    def __init__(self, content: bytes):
        import tiktoken

        spec = json.loads(content)
        before, model = spec["pre_tokenizer"] or {}, spec["model"]
        if (
            model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
            or not before.get("use_regex", True) or spec.get("normalizer") or spec.get("post_processor")
        ):
            raise ValueError("not a plain byte-level BPE tokenizer")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(" " in text for text in special):
            raise ValueError("a special token with a space in it")
        byte = _byte_values()
        ranks = {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids do not follow the order of merges")
        self._bpe = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        by_id = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self._sizes = np.array([len(t) for t in tokens])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._table: dict[bytes, bytes] = {}
        self._held = 0

    def encode(self, text: bytes) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        ids = self._table.get(text)
        if ids is None:
            ids = self._bpe.encode_to_numpy(text.decode(), allowed_special="all").astype("<u4").tobytes()
            self._held += len(text) + len(ids) + 150
            if self._held > TABLE_BYTES:
                self._table.clear()
                self._held = 0
            self._table[text] = ids
        return ids

    def decode(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, dtype="<u4")
        sizes = self._sizes[tokens]
        ends = np.cumsum(sizes)
        at = np.repeat(self._starts[tokens] - ends + sizes, sizes)
        return self._bytes[at + np.arange(len(at))].tobytes()


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def chunk_edges(block: words.Block) -> np.ndarray:
    """Where the parts of a block's texts begin and end that are encoded by themselves."""
    data = block.data
    rolling = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP)
    for width in (1, 2, 4, 8):
        rolling[width:] += rolling[:-width] * np.uint64(pow(_STEP, width, 1 << 64))
    cuts = np.flatnonzero(rolling >> np.uint64(64 - CUT_BITS) == 0) + 1
    sure = np.flatnonzero((data[:-1] == 0x20) & _VISIBLE[data[1:]]) if len(data) else cuts
    known = np.sort(np.concatenate([sure, block.text_at]), kind="stable")
    after = np.searchsorted(known, cuts, side="right")
    edges = np.sort(np.concatenate([known[after - 1], known[np.minimum(after, len(known) - 1)], block.text_at]))
    return edges[np.r_[True, edges[1:] != edges[:-1]]]


def _encode_rows(vocabulary):
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(vocabulary.value)
        for block in words.blocks(batch.column(0)):
            data, edges = block.data.tobytes(), chunk_edges(block)
            parts = np.searchsorted(edges, block.text_at)
            edges = edges.tolist()
            out = [
                b"".join(known.encode(data[edges[i]:edges[i + 1]]) for i in range(lo, hi))
                for lo, hi in zip(parts[:-1].tolist(), parts[1:].tolist(), strict=True)
            ]
            kept = [c.slice(block.rows.start, len(out)) for c in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(out, pa.binary())], [*batch.schema.names[1:], "token_ids"]
            )

    return rows


def _decode_rows(vocabulary):
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(vocabulary.value)
        for lo in range(0, len(batch), 256):
            part = batch.slice(lo, 256)
            text = [known.decode(ids.as_py() or b"").decode("utf-8", "replace") for ids in part.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(text, pa.string())], [*batch.schema.names, "decoded"]
            )

    return rows


def _shared(df: DataFrame, path: str):
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encoder(documents: DataFrame, vocabulary: str) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """For tasks that go on with the tokens: a function from a batch, texts first, to
    batches of its other columns and token_ids."""
    return _encode_rows(_shared(documents, vocabulary))


def _fields(df: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema.fields)


def encode(documents: DataFrame, vocabulary: str, *keep: str) -> DataFrame:
    """Columns ``keep`` of ``documents`` and token_ids, the tokens of column text.

    ``vocabulary`` is a tokenizer's JSON file, read where the session runs. Ids are
    little-endian unsigned 32-bit integers. A null text is empty and has no tokens. The
    text of a special token gives that token. Every row stands for itself, so repeated
    rows and nulls in other columns pass unchanged.
    """
    kept = documents.select(*keep)
    source = documents.select(F.coalesce("text", F.lit("")).alias("text"), *keep)
    return per_batch(source, encoder(documents, vocabulary), _fields(kept) + "token_ids binary")


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with column decoded, the text of column token_ids. Bytes that are no
    UTF-8 become the replacement character; null is no tokens."""
    rest = [c for c in tokens.columns if c != "token_ids"]
    source = tokens.select("token_ids", *rest)
    return per_batch(source, _decode_rows(_shared(tokens, vocabulary)), _fields(source) + "decoded string")
