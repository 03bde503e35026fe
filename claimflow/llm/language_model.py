"""A word-pair language model whose estimates are mixed by deleted interpolation."""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import saved
from claimflow.llm.words import hash_words, mix, slices

#: Of every ten documents, by the checksum of their id, the first is never learned from and the
#: second sets the mixture weights; its counts are added afterwards.
FOLDS, UNSEEN, TUNING = 10, 0, 1
#: Bytes of text whose words are counted, and later looked up, together in one task.
GROUP_BYTES = 8 << 20
#: A context's bucket is the number of binary digits of its count, up to this.
BUCKETS = 24
#: Steps of likelihood ratios, per power of two, at which held-out tokens are counted.
RATIO_STEPS = 8
END = np.uint64(0x5BD1E9955BD1E995)
#: Bytes kept of the hash of a single token, and of a pair, besides the bits that choose the part.
KEY_BYTES = {1: 7, 2: 5}


@dataclass(frozen=True)
class Mixture:
    """Weights of the pair, single and uniform estimates for each bucket, and the corpus totals."""

    weights: np.ndarray
    tokens: int
    vocabulary: int


def fold_of(doc_id: Column) -> Column:
    """The fold of a document: the checksum of its id's digits, modulo ten."""
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS).cast("int")


def _tokens(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts of a group, pairs with the token before, and the tokens' offsets by text.

    An end follows each text's words, and an end stands before its first word.
    """
    found, counts = [], [np.zeros(1, np.int64)]
    for batch in group.select(["text"]).combine_chunks().to_batches():
        for part in slices(batch):
            words, bounds = hash_words(part.column("text"))
            found.append(np.insert(words, bounds[1:], END))
            counts.append(np.diff(bounds) + 1)
    tokens = np.concatenate(found)
    before = np.concatenate([[END], tokens[:-1]])
    return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens), np.cumsum(np.concatenate(counts))


def _distinct(group: pa.Table):
    """For single tokens and pairs: the order, the distinct keys sorted, and each token's key number."""
    tokens, pairs, offsets = _tokens(group)
    return offsets, {1: np.unique(tokens, return_inverse=True), 2: np.unique(pairs, return_inverse=True)}


def _squeeze(keys: np.ndarray, bits: int, width: int) -> bytes:
    """Sorted keys of a part, cut to ``width`` bytes below the part's bits, as compressed steps."""
    cut = (keys << np.uint64(bits)) >> np.uint64(64 - 8 * width)
    steps = np.diff(cut, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return zlib.compress(np.ascontiguousarray(steps[:, :width].T).tobytes(), 1)


def _expand(data: bytes, width: int) -> np.ndarray:
    steps = np.frombuffer(zlib.decompress(data), np.uint8).reshape(width, -1).T
    wide = np.zeros((len(steps), 8), np.uint8)
    wide[:, :width] = steps
    return np.cumsum(wide.view(np.uint64).ravel(), dtype=np.uint64)


def _count(bits: int):
    """Distinct tokens and pairs of a group of texts, with their counts, cut into parts by hash."""
    def run(group: pa.Table) -> pa.Table:
        offsets, kinds = _distinct(group)
        fold = np.repeat(group.column("fold").to_numpy(), np.diff(offsets))
        rows = []
        for kind, (keys, numbers) in kinds.items():
            learned = np.bincount(numbers[fold > TUNING], minlength=len(keys)).astype(np.uint32)
            tuning = np.bincount(numbers[fold == TUNING], minlength=len(keys)).astype(np.uint32)
            cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
            for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)])):
                if b > a:
                    rows.append((kind, part, group.column("group")[0].as_py(), _squeeze(keys[a:b], bits, KEY_BYTES[kind]),
                                 learned[a:b].tobytes(), tuning[a:b].tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
            ["kind", "part", "group", "keys", "learned", "tuning"])
    return run


def _add_up(part: pa.Table) -> pa.Table:
    """Give every group the whole corpus's counts of its keys in this part."""
    kind = part.column("kind")[0].as_py()
    keys = [_expand(x, KEY_BYTES[kind]) for x in part.column("keys").to_pylist()]
    distinct, numbers = np.unique(np.concatenate(keys), return_inverse=True)
    totals = {}
    for name in ("learned", "tuning"):
        counts = np.frombuffer(b"".join(part.column(name).to_pylist()), np.uint32)
        totals[name] = np.bincount(numbers, counts, len(distinct)).astype(np.uint32)
    both = totals["learned"].astype(np.int64) + totals["tuning"]
    ends = np.cumsum([len(k) for k in keys])
    pick = lambda total: [total[numbers[b - len(k):b]].tobytes() for k, b in zip(keys, ends)]
    n = part.num_rows
    return pa.table([part.column("kind"), part.column("part"), part.column("group"), pa.array(pick(totals["learned"]), pa.binary()),
                     pa.array(pick(totals["tuning"]), pa.binary()), pa.array([int((both > 0).sum())] * n, pa.int64()),
                     pa.array([int(both.sum())] * n, pa.int64()), pa.array([int(totals["learned"].sum())] * n, pa.int64())],
                    ["kind", "part", "group", "learned", "tuning", "vocabulary", "tokens", "learned_tokens"])


def _looked_up(group: pa.Table, counts: pa.Table, names: tuple[str, ...]):
    """Counts of each token, of the token before it, and of the pair."""
    offsets, kinds = _distinct(group)
    found = {}
    for kind in (1, 2):
        rows = sorted((r for r in counts.to_pylist() if r["kind"] == kind), key=lambda r: r["part"])
        found[kind] = sum(np.frombuffer(b"".join(r[name] for r in rows), np.uint32).astype(np.int64) for name in names)
    singles = found[1][kinds[1][1]]
    end = found[1][np.searchsorted(kinds[1][0], END)]
    return offsets, singles, np.concatenate([[end], singles[:-1]]), found[2][kinds[2][1]]


def _buckets(contexts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(contexts.astype(np.float64))[1], BUCKETS - 1)


def _ratios(tokens: int, vocabulary: int):
    """How often each mix of estimates occurs among the tokens of the tuning fold."""
    def run(group: pa.Table, counts: pa.Table) -> pa.Table:
        _, single, context, pair = _looked_up(group, counts, ("learned",))
        with np.errstate(divide="ignore", invalid="ignore"):
            by_pair = np.round(RATIO_STEPS * np.log2(pair / context * (vocabulary + 1)))
            by_single = np.round(RATIO_STEPS * np.log2(single / tokens * (vocabulary + 1)))
        none = -9999
        rows = np.stack([_buckets(context), np.where(pair > 0, by_pair, none), np.where(single > 0, by_single, none)], axis=1)
        distinct, n = np.unique(rows.astype(np.int64), axis=0, return_counts=True)
        return pa.table([*(pa.array(c) for c in distinct.T), pa.array(n)], ["bucket", "pair", "single", "n"])
    return run


def fit_weights(bucket: np.ndarray, pair: np.ndarray, single: np.ndarray, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights of each bucket that make the held-out tokens likeliest, by expectation-maximisation.

    ``pair`` and ``single`` are the two estimates relative to the uniform one.  A bucket without
    tokens keeps equal weights.
    """
    estimates = np.stack([pair, single, np.ones(len(n))], axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        shares = weights[bucket] * estimates
        shares *= (n / np.maximum(shares.sum(axis=1), 1e-300))[:, None]
        sums = np.stack([np.bincount(bucket, s, BUCKETS) for s in shares.T], axis=1)
        total = sums.sum(axis=1, keepdims=True)
        weights = np.where(total > 0, (sums + 1e-3) / (total + 3e-3), weights)
    return weights


def _scores(model: Mixture):
    tokens, vocabulary = model.tokens, model.vocabulary

    def run(group: pa.Table, counts: pa.Table) -> pa.Table:
        offsets, single, context, pair = _looked_up(group, counts, ("learned", "tuning"))
        weights = model.weights[_buckets(context)]
        likely = (weights[:, 0] * pair / np.maximum(context, 1) + weights[:, 1] * single / max(tokens, 1)
                  + weights[:, 2] / (vocabulary + 1))
        base = np.log10((single + 0.1) / (tokens + 0.1 * (vocabulary + 1)))
        sums = lambda values: np.add.reduceat(values, offsets[:-1])
        return pa.table({
            "doc_id": group.column("doc_id"), "held_out": pa.array(group.column("fold").to_numpy() == UNSEEN),
            "n_tokens": pa.array(np.diff(offsets)), "n_known": pa.array(sums((single > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(group.num_rows, tokens, np.int64)),
            "base_score": pa.array(sums(base)), "score": pa.array(sums(np.log10(likely)))})
    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every document (``doc_id``, ``text``) with a model learned from nine tenths of them.

    The probability of a token is a mix of its share after the token before it, its share of all
    tokens, and the uniform share.  How they are mixed depends on how often the token before was
    seen.  The weights are learned on a tenth of the documents that the counts leave out then.

    Returns ``doc_id``, ``held_out`` (never learned from), ``n_tokens`` (words and an end),
    ``n_known``, ``train_tokens``, ``base_score`` (single tokens with 0.1 added to each count) and
    ``score``, both as log10 probabilities.  A null text has only the end.  Repeated rows are each
    counted and scored.

    Texts are dealt to groups that a task can hold.  A group asks once for each distinct token and
    pair, and gets back counts in the same order, so frequent words cost a row per group.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text", fold_of(F.col("doc_id")).alias("fold"))
    size, rows = keyed.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    if not rows:
        return docs.sparkSession.createDataFrame([], _SCORED)
    groups = 1 + (size or 0) // GROUP_BYTES
    bits = math.ceil(math.log2(groups))
    # The tuning fold has groups of its own, so that it can be looked up alone.
    grouped = keyed.withColumn("group", F.expr(
        f"cast(if(fold = {TUNING}, {groups} + pmod(xxhash64(doc_id), {1 + groups // FOLDS}), "
        f"pmod(xxhash64(doc_id), {groups})) as int)"))
    counts = saved(grouped.groupBy("group").applyInArrow(
        _count(bits), "kind int, part int, group int, keys binary, learned binary, tuning binary").groupBy("kind", "part").applyInArrow(
        _add_up, "kind int, part int, group int, learned binary, tuning binary, vocabulary long, tokens long, "
                 "learned_tokens long"), "counts")
    totals = counts.where("kind = 1").groupBy("part").agg(*(F.max(c).alias(c) for c in ("vocabulary", "tokens", "learned_tokens")))
    vocabulary, tokens, learned = (x or 0 for x in totals.agg(F.sum("vocabulary"), F.sum("tokens"), F.sum("learned_tokens")).first())
    counts = counts.select("kind", "part", "group", "learned", "tuning")

    tuning = grouped.where(F.col("fold") == TUNING).groupBy("group").cogroup(
        counts.where(F.col("group") >= groups).groupBy("group")).applyInArrow(
        _ratios(max(learned, 1), vocabulary), "bucket long, pair long, single long, n long")
    seen = tuning.groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n")).toPandas()
    ratio = lambda steps: np.where(steps == -9999, 0.0, 2.0 ** (steps / RATIO_STEPS))
    weights = fit_weights(seen["bucket"].to_numpy(np.int64), ratio(seen["pair"].to_numpy(np.float64)),
                          ratio(seen["single"].to_numpy(np.float64)), seen["n"].to_numpy(np.float64))
    return grouped.groupBy("group").cogroup(counts.groupBy("group")).applyInArrow(
        _scores(Mixture(weights, tokens, vocabulary)), _SCORED)


_SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
           "base_score double, score double")
