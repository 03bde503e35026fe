"""Packing tokenized documents into sequences of a fixed length by local search."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import saved
from claimflow.llm.words import WHITE, hash_spans, slices, text_bytes

LENGTH = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
#: Pieces that one task packs.  A task leaves about one sequence partly empty.
SHARD = 100_000
#: Distinct words whose ids a worker remembers.
REMEMBERED = 500_000

#: Texts with white space outside ASCII's, or with the text of a special token, are encoded whole.
_WHOLE = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|<\|endoftext\|>"


class Encoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    The tokenizer never joins the end of a word with the white space after it, so a text's ids
    are those of its words, each with the white space before it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def _learn(self, words: np.ndarray, texts: list[str]) -> None:
        found = self._ids(texts)
        lengths = np.array([len(x) for x in found], np.int64)
        order = np.argsort(np.concatenate([self.words, words]), kind="stable")
        starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.words = np.concatenate([self.words, words])[order]
        self.starts, self.lengths = starts[order], np.concatenate([self.lengths, lengths])[order]
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null has none."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return [np.zeros(0, np.uint32)] * len(texts)
        white = WHITE[data]
        begins = np.append(True, white[1:] & ~white[:-1])
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        hashes, first, inverse = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.words) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.words, hashes)
        new = np.append(self.words, np.uint64(0))[at] != hashes
        new |= at == len(self.words)
        raw = data.tobytes()
        if new.any():
            self._learn(hashes[new], [raw[starts[i]:ends[i]].decode() for i in first[new]])
        at = np.searchsorted(self.words, hashes)[inverse]
        lengths = self.lengths[at]
        sums = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(self.starts[at] - sums[:-1], lengths) + np.arange(sums[-1])]
        bounds = sums[np.searchsorted(starts, offsets)]
        found = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(pc.match_substring_regex(texts, _WHOLE).fill_null(False).to_numpy(zero_copy_only=False)):
            found[i] = self._ids([texts[i].as_py()])[0]
        return found


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _pieces(path: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, count = _encoder(path), 0
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                rows = []
                for doc_id, place, ids in zip(part.column("doc_id").to_pylist(), part.column("place").to_pylist(),
                                              encoder.encode(part.column("text"))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), count, place))
                        count += 1
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "row", "place"])
        # Other tasks use this process next, and would carry what the encoder holds.
        del encoder
        _encoder.cache_clear()
    return run


class Bins:
    """Bins of a fixed capacity that are filled by best fit and then improved by exchanges."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.items: list[list[int]] = []
        self.fill: list[int] = []
        self.bin_of = [0] * len(sizes)
        by_gap: dict[int, list[int]] = {}
        gaps = 0  # bit g is set if a bin has a gap of g
        for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            size = sizes[item]
            fitting = gaps >> size
            if fitting:
                gap = size + (fitting & -fitting).bit_length() - 1
                place = by_gap[gap].pop()
                if not by_gap[gap]:
                    gaps ^= 1 << gap
            else:
                gap, place = capacity, len(self.fill)
                self.items.append([])
                self.fill.append(0)
            self._put(item, place)
            if gap > size:
                by_gap.setdefault(gap - size, []).append(place)
                gaps |= 1 << gap - size

    def _put(self, item: int, place: int) -> None:
        self.items[place].append(item)
        self.fill[place] += self.sizes[item]
        self.bin_of[item] = place

    def _take(self, item: int) -> None:
        place = self.bin_of[item]
        self.items[place].remove(item)
        self.fill[place] -= self.sizes[item]

    def improve(self) -> None:
        """Exchange items between underfull bins while that raises the sum of squared fills.

        The fullest bins are completed first, at the cost of emptier ones, until those are empty.
        """
        changed = True
        while changed:
            changed = False
            open_bins = sorted((b for b, f in enumerate(self.fill) if 0 < f < self.capacity), key=lambda b: -self.fill[b])
            self.holders: dict[int, set[int]] = {}
            self.sizes_held = 0
            for place in open_bins:
                for item in self.items[place]:
                    self._hold(item)
            for place in open_bins:
                for item in self.items[place]:
                    self._release(item)
                while 0 < self.fill[place] < self.capacity and self._exchange(place):
                    changed = True

    def _hold(self, item: int) -> None:
        self.holders.setdefault(self.sizes[item], set()).add(item)
        self.sizes_held |= 1 << self.sizes[item]

    def _release(self, item: int) -> None:
        held = self.holders.get(self.sizes[item], set())
        held.discard(item)
        if not held:
            self.sizes_held &= ~(1 << self.sizes[item])

    def _largest(self, above: int, most: int) -> int:
        """The largest size over ``above`` and up to ``most`` that an emptier bin holds, or 0."""
        size = (self.sizes_held & ((1 << most + 1) - 1)).bit_length() - 1
        return size if size > above else 0

    def _exchange(self, place: int) -> bool:
        """Make one bin fuller: move an item in, or swap one for one, one for two or two for one."""
        own, gap = self.items[place], self.capacity - self.fill[place]
        pairs = [(a, b) for i, a in enumerate(own) for b in own[:i]]
        best, swap = 0, None
        for out in [(), *((a,) for a in own), *pairs]:
            leaving = sum(self.sizes[i] for i in out)
            size = self._largest(leaving + best, leaving + gap)
            if size:
                best, swap = size - leaving, (out, (next(iter(self.holders[size])),))
            if best == gap:
                break
        if best < gap:
            for out in ((a,) for a in own):
                leaving = self.sizes[out[0]]
                for size, held in self.holders.items():
                    other = self._largest(leaving + best - size, leaving + gap - size) if held and size < leaving + gap else 0
                    if other and (other != size or len(held) > 1):
                        first = next(iter(held))
                        second = next(i for i in self.holders[other] if i != first)
                        if self.bin_of[first] == self.bin_of[second]:
                            best, swap = other + size - leaving, (out, (first, second))
        if not swap:
            return False
        out, into = swap
        source = self.bin_of[into[0]]
        for item in into:
            self._release(item)
            self._take(item)
            self._put(item, place)
        for item in out:
            self._take(item)
            self._put(item, source)
            self._hold(item)
        return True


def _pack(length: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc_id", "piece"])
        bins = Bins(shard["length"].tolist(), length)
        bins.improve()
        # A sequence comes where its longest piece was.
        bin_of = np.array(bins.bin_of)
        place = shard["place"].groupby(bin_of).last().rank(method="first").astype("int64")[bin_of].to_numpy() - 1
        sizes = shard.groupby(place)["length"]
        return shard.assign(sequence_id=shard["shard"] * (1 << 32) + place,
                            offset=sizes.cumsum() - shard["length"]).drop(columns=["shard", "place"])
    return run


def pack_documents(docs: DataFrame, *, tokenizer: str | None = None, length: int = LENGTH,
                   end_id: int = END_ID, order: Column | None = None) -> DataFrame:
    """Pack whole documents (``doc_id``, ``text``) into as few sequences of ``length`` ids as possible.

    A document is its text's ids and ``end_id``; a null text has only that.  A longer one is cut
    into pieces of ``length`` ids, of which the first may be shorter.  ``tokenizer`` is the path
    of a ``tokenizers`` file on every machine; by default it is sought in ``TOKENIZER_DIR``.

    With ``order``, a whole number for each row, documents that follow each other in it are packed
    together, and ``sequence_id`` follows it as far as the packing allows.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, its place in the sequence.  Repeated rows are packed each.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = saved(docs.select(
        F.col("doc_id").cast("long"), "text", (F.lit(0) if order is None else order).cast("long").alias("place")).mapInArrow(
        _pieces(path, length, end_id), f"{columns}, row long, place long"), "pieces")
    shards = max(1, -(-pieces.count() // SHARD))
    if order is None:
        spread = pieces.withColumn("shard", F.expr(f"pmod(xxhash64(doc_id, row), {shards})"))
    else:
        spread = pieces.repartitionByRange(shards, "place", "piece").withColumn("shard", F.spark_partition_id().cast("long"))
    return spread.drop("row").groupBy("shard").applyInPandas(_pack(length), f"{columns}, sequence_id long, offset long")
