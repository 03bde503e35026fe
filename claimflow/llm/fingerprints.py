"""Document fingerprints by order MinHash, which resemble each other as the texts' edit distance does."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.words import hash_runs, hash_words, mix

#: Words in a k-mer; a shorter text is one k-mer.
KMER_WORDS = 3
#: Tuples in a fingerprint, and k-mers in a tuple.
TUPLES, TUPLE_SIZE = 64, 2

_FACTORS, _SHIFTS = np.random.Generator(np.random.PCG64(17)).integers(
    1, 1 << 32, (2, TUPLES, 1), dtype=np.uint64).astype(np.uint32)
_FACTORS |= np.uint32(1)


def _occurrences(kmers: np.ndarray) -> np.ndarray:
    """How many equal k-mers come before each one."""
    order = np.argsort(kmers, kind="stable")
    ordered = kmers[order]
    places = np.arange(len(kmers))
    first = np.maximum.accumulate(np.where(np.append(True, ordered[1:] != ordered[:-1]), places, 0))
    numbers = np.empty(len(kmers), np.uint64)
    numbers[order] = places - first
    return numbers


def _least(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each hash function, which of its places in ``among`` have the least values, in text order."""
    values = keys[among] * _FACTORS + _SHIFTS
    rows = np.arange(TUPLES)
    found = []
    for _ in range(min(TUPLE_SIZE, among.shape[1])):
        best = values.argmin(axis=1)
        found.append(among[rows, best] if among.shape[0] > 1 else among[0, best])
        values[rows, best] = np.uint32(0xFFFFFFFF)
    return np.sort(np.stack(found, axis=1), axis=1)


def sketch(text: str) -> np.ndarray:
    """The fingerprint of a text as 16-bit numbers; a text without words has none but zeros."""
    words, _ = hash_words(pa.array([text], pa.large_string()))
    if not len(words):
        return np.zeros(TUPLES, np.uint16)
    kmers = hash_runs(words, min(KMER_WORDS, len(words)))
    keys = (mix(kmers + _occurrences(kmers) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)
    chosen = [_least(keys, np.arange(a, min(a + 4096, len(keys)))[None, :]) for a in range(0, len(keys), 4096)]
    places = chosen[0] if len(chosen) == 1 else _least(keys, np.concatenate(chosen, axis=1))
    tuples = np.zeros(TUPLES, np.uint64)
    for column in places.T:
        tuples = mix(tuples + kmers[column])
    return (tuples >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal tuples: 1 for equal texts, near 0 for unrelated ones."""
    return float((a == b).mean())


def _compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, each is edited with the one after it; rows marked ``ahead`` only serve that."""
    previous = None
    for batch in batches:
        rows = []
        for doc_id, text, stretch, ahead in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "stretch", "ahead"))):
            text = text or ""
            if previous and previous[2] == stretch and previous[3] and ahead:
                continue
            own = sketch(text)
            if previous and previous[2] == stretch:
                rows.append(_row(*previous[:2], previous[4], text, own))
            previous = None if ahead else (doc_id, text, stretch, ahead, own)
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()))], [
                "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _row(doc_id: int, text: str, own: np.ndarray, after: str, of_after: np.ndarray) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + after[:half]
    of_edited = sketch(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.astype(">u2").tobytes().hex(),
            of_edited.astype(">u2").tobytes().hex(), likeness(own, of_edited), likeness(own, of_after))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each document (``doc_id``, ``text``), and an edited text of it for comparison.

    The edited text has the last half of its characters replaced by the first characters of the
    next document, by ascending ``doc_id`` and then text; after the last comes the first.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    and how like the fingerprint is to the edited text's (``near_edited``) and to the next
    document's (``near_next``), from 0 to 1.  A null text is empty; a null id comes first.

    The ids are cut into stretches of about equal size.  Each stretch also gets the document
    that follows it, so whole texts move once.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"))
    stretches = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    least, cuts = keyed.agg(F.min("key"), F.percentile_approx(
        "key", [i / stretches for i in range(1, stretches)], 20 * stretches)).first()
    cuts = np.unique(np.array(cuts or [], np.int64))
    cuts = cuts[cuts > (least if least is not None else 0)]

    def places(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(cuts, keys, side="right")
        before = np.where(np.isin(keys, cuts), own - 1, np.where(keys == least, len(cuts), -1))
        return pa.StructArray.from_arrays([pa.array(own, pa.int32()), pa.array(before, pa.int32())], ["own", "before"])

    places.__annotations__ = {"keys": pa.Array, "return": pa.Array}
    copies = F.expr("CASE WHEN at.before < 0 THEN array(named_struct('stretch', at.own, 'ahead', false)) ELSE array("
                    "named_struct('stretch', at.own, 'ahead', false), named_struct('stretch', at.before, 'ahead', true)) END")
    return keyed.withColumn("at", F.arrow_udf(places, "own int, before int")("key")).select(
        "doc_id", "text", "key", F.explode(copies).alias("copy")).select(
        "doc_id", "text", "key", "copy.*").repartition("stretch").sortWithinPartitions(
        "stretch", "ahead", "key", "text").mapInArrow(
        _compare_with_next, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                            "edited_fingerprint string, near_edited double, near_next double")
