"""Quality rules whose failures are kept as bits, so that policies need no second look at a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
WHITE = r"[\x20\x09-\x0D]+"

#: A rule's bit is its place in this list.  New rules go to the end, so that old ledgers stay valid.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "n_symbols * 10 > n_words",
    "repeated_lines": "n_dup_lines * 2 > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "n_exclamations * 4 > n_words",
}

#: Each version of the policy names the rules that reject a document.
POLICIES = {
    1: ["few_words", "repeated_windows"],
    2: ["few_words", "repeated_windows", "many_symbols", "repeated_lines", "odd_word_length", "shouting"],
}


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by the windows that occur twice or more in the text."""
    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, i: F.coalesce(F.least(F.lit(WINDOW), F.get(places, i + 1) - p), F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b)

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        return F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])

    def of(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      _with(F.sort_array(_with(ordered, repeated)), covered)).otherwise(0)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                         lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) > WINDOW, _with(hashes, of)).otherwise(0)


def measure(text: Column) -> Column:
    """What the rules look at, as a struct of counts; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, WHITE, "")) > 0)
    only = lambda keep: F.length(F.regexp_replace(text, keep, "")).cast("long")
    words = F.filter(F.split(text, WHITE), lambda word: word != "")
    counts = lambda words: F.struct(F.size(words).cast("long").alias("n_words"),
                                    _repeated_words(words).cast("long").alias("n_repeat_words"))
    of_lines = lambda lines: F.struct(F.size(lines).cast("long").alias("n_lines"), (
        F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))
    return F.struct(_with(words, counts).alias("w"), _with(lines, of_lines).alias("l"),
                    only(WHITE).alias("word_chars"), only(r"[^#*$%&|<>]+").alias("n_symbols"),
                    only(r"[^!]+").alias("n_exclamations"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Evaluate every rule once on each document (``doc_id``, ``text``).

    Returns ``doc_id``, the measurements, and ``failures``: a long with a bit for each failed
    rule.  Other columns are left out.  A null or blank text has no words and fails ``few_words``.
    """
    measured = docs.select("doc_id", measure(F.col("text")).alias("m")).select("doc_id", "m.w.*", "m.l.*", "m.*").drop(
        "w", "l")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def policy_mask(version: int) -> int:
    """The bits of the rules that a version of the policy applies."""
    return sum(1 << list(RULES).index(name) for name in POLICIES[version])


def apply_policy(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """Add ``base_failed`` (by version 1) and ``kept`` (by the given version) from the stored bits."""
    failed = lambda of: F.col("failures").bitwiseAND(F.lit(policy_mask(of))) != 0
    return ledger.withColumns({"base_failed": failed(1), "kept": ~failed(1) & ~failed(version)})


def ablate_rules(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects.

    Documents are first counted by their bits, so a handful of rows answers for all.
    """
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(version))).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, name in enumerate(RULES) if name in POLICIES[version]))
    hit = F.col("bits").bitwiseAND(F.col("of.bit")) != 0
    return counts.select("bits", "count", F.explode(rules).alias("of")).groupBy("of.rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("of.bit"), F.col("count")).otherwise(0)).alias("failed_alone"))
