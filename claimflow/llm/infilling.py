"""Fill-in-the-middle texts: a text's middle moves to its end, so that a model learns to infill."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimflow.llm.words import WHITE, mix, slices, text_bytes

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Texts in a hundred that are rearranged, and of these the ones whose suffix comes first.
INFILL_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
SEED = 42

_ADDED = [StructField("n_units", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
          StructField("middle_chars", LongType()), StructField("output", StringType())]


class SkipList:
    """An indexable skip list over a text's units.

    The lowest lane links every unit to the next; about one in four units is on the lane above,
    and so on.  Each link carries how many units and how many code points it passes over.
    """

    def __init__(self, points: np.ndarray):
        """``points`` are the code points of each unit."""
        chances = mix(np.arange(len(points), dtype=np.uint64))
        units, below = np.ones(len(points), np.int64), np.arange(len(points))
        self.lanes = [(units, points, below)]
        while len(units) > 4:
            rare = chances & np.uint64((1 << 2 * len(self.lanes)) - 1) == 0
            rare[0] = True
            below = np.flatnonzero(rare)
            chances, units, points = chances[below], np.add.reduceat(units, below), np.add.reduceat(points, below)
            self.lanes.append((units, points, below))

    def points_before(self, rank: int) -> int:
        """Code points in the first ``rank`` units: from the top lane down, take each link that does not pass the rank."""
        at = passed = found = 0
        for units, points, below in reversed(self.lanes):
            while passed < rank and passed + units[at] <= rank:
                passed += int(units[at])
                found += int(points[at])
                at += 1
            if passed == rank:
                break
            at = below[at]
        return found


def unit_points(texts: pa.Array) -> list[np.ndarray]:
    """The code points of each unit of each text.

    A unit is a word with the white space before it, or the white space that ends a text.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return [np.zeros(0, np.int64)] * len(texts)
    white = WHITE[data]
    begins = np.append(True, white[1:] & ~white[:-1])
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    points = np.add.reduceat((data & 0xC0 != 0x80).astype(np.int64), starts)
    bounds = np.searchsorted(starts, offsets)
    return [points[a:b] for a, b in zip(bounds, bounds[1:])]


def _draws(seed: int, doc_id: object) -> list[int]:
    """Four random numbers below 2**32 that depend on the seed and the document only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def _rearrange(marks: tuple[str, str, str], infill: int, suffix_first: int, seed: int):
    marked = re.compile("|".join(map(re.escape, marks)))
    before_prefix, before_suffix, before_middle = marks

    def one(doc_id: object, text: str, points: np.ndarray) -> tuple:
        cut, other_cut, chance, order = _draws(seed, doc_id)
        if not text or chance % 100 >= infill or marked.search(text):
            return len(points), "plain", None, None, text
        units = SkipList(points)
        a, b = (units.points_before(rank) for rank in sorted(x % (len(points) + 1) for x in (cut, other_cut)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < suffix_first:
            return len(points), "spm", a, b - a, "".join((before_suffix, suffix, before_prefix, prefix, before_middle, middle))
        return len(points), "psm", a, b - a, "".join((before_prefix, prefix, before_suffix, suffix, before_middle, middle))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                rows = [one(doc_id, text or "", points) for doc_id, text, points in zip(
                    part.column("doc_id").to_pylist(), texts.to_pylist(), unit_points(texts))]
                added = [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
                yield pa.record_batch([*part.columns, *added], [*part.schema.names, *(f.name for f in _ADDED)])
    return run


def fill_in_middle(docs: DataFrame, *, marks: tuple[str, str, str] = MARKS, infill_percent: int = INFILL_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED) -> DataFrame:
    """Rearrange texts so that their middle comes last.

    ``docs`` has ``doc_id`` and ``text``.  Two random cuts between words part a text into prefix,
    middle and suffix, any of which may be empty.  The same document is always cut alike, so
    repeated rows give equal results; rows without a ``doc_id`` share their random numbers.

    All columns are kept, and these are added (in place of columns with their names): ``n_units``,
    the words of the text, white space at its end included; ``form``; ``prefix_chars`` and
    ``middle_chars``; and ``output``.  The form ``psm`` has prefix, suffix and middle, ``spm`` has
    suffix, prefix and middle, each after its mark.  ``plain`` is the text as it was: the rest of
    the texts, empty and null ones (which give an empty output), and any that contains a mark.
    """
    docs = docs.drop(*(field.name for field in _ADDED))
    return docs.mapInArrow(_rearrange(marks, infill_percent, suffix_first_percent, seed), StructType([*docs.schema.fields, *_ADDED]))


def original_text(output: Column | str = "output", form: Column | str = "form",
                  marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made an output from; a null one comes back empty."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # No text with a mark is rearranged, so the marks part the output in four; the first part is empty.
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
