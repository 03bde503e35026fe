"""Grouping spelling variants: words one edit apart, found by walking a trie level by level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import saved
from claimflow.llm.words import hash_without_each

#: Letters of words, and how many letters and occurrences a word has at least.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_CHARS = 5
LEAST_COUNT = 3
#: A variant's form occurs at least so many times as often as the variant.
FORM_RATIO = 2
#: The walk has a step for each letter, so longer words are compared in another way.
WALKED_CHARS = 32

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIR = ["word", "n", "near", "near_n"]


def word_runs(docs: DataFrame) -> DataFrame:
    """The runs of 5 Latin letters or more (``doc_id``, ``word``) in documents (``doc_id``, ``text``), A-Z lowered.

    Every occurrence has a row; null texts have none.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(
        "text", F.lit(f"[{LETTERS}]{{{LEAST_CHARS},}}"), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate(
        "word", _CAPITALS, _CAPITALS.lower())).otherwise(F.col("word")))


def count_words(runs: DataFrame) -> DataFrame:
    """The words (``word``, ``n``) with 5 letters and 3 occurrences at least."""
    return runs.where(F.length("word") >= LEAST_CHARS).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= LEAST_COUNT)


def _walk(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one edit, each pair once.

    Words are read forwards in one trie and backwards in another.  Each starts at the node of its
    first half, so that an edit in either half falls in the sparse depth of one of them.  A state
    is a word's letters, the place reached in them, the node reached in the trie and the edits made.
    At each depth the states are joined with the edges of that depth: a state goes on along
    its own letter, or makes its only edit, which changes or skips a letter.  (An added letter is
    one that the other word skips; a changed letter is found from the word with the lesser one.)
    """
    forwards = F.struct(F.lit(">").alias("trie"), F.col("word").alias("letters"), F.floor(F.length("word") / 2).cast("int").alias("place"))
    backwards = F.struct(F.lit("<").alias("trie"), F.reverse("word").alias("letters"), F.ceil(F.length("word") / 2).cast("int").alias("place"))
    starts = saved(words.select("n", F.explode(F.array(forwards, backwards)).alias("way")).select(
        "way.trie", "way.letters", "n", "way.place", F.length("way.letters").alias("size")), "trie-starts")
    edges = saved(starts.withColumn("depth", F.explode(F.expr("sequence(place, size - 1)"))).selectExpr(
        "depth", "concat(trie, left(letters, depth)) AS node", "substr(letters, depth + 1, 1) AS letter",
        "if(depth + 1 = size, n, 0) AS ends").groupBy("depth", "node", "letter").agg(F.max("ends").alias("ends")), "trie-edges", "depth")

    # ``ends`` is the count of the word that ends at the state's node, or 0.
    starts = starts.selectExpr("letters", "n", "size", "place", "concat(trie, left(letters, place)) AS node", "0 AS edits", "0L AS ends")
    first, last = starts.agg(F.min("place"), F.max("size")).first()
    reached = starts.limit(0)
    pairs = reached.withColumn("found", F.lit(True))
    # The last letter may be skipped too, where the node itself ends a word.
    found = F.expr("ends > 0 AND (place = size OR edits = 0 AND place = size - 1"
                   " AND (node > '>' OR substr(letters, place, 1) <> substr(letters, size, 1)))")
    for depth in range(first or 0, last or 0):
        states = reached.where("place < size").drop("found").union(starts.where(F.col("place") == depth))
        # Of equal letters in a row, only the last one of the word is skipped.
        skips = F.expr("edits = 0 AND substr(letters, place + if(node < '>', 0, 2), 1) <> substr(letters, place + 1, 1)")
        moves = states.withColumn("skipped", F.explode(F.when(skips, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))).selectExpr(
            "letters", "n", "size", "place + skipped AS place", "node", "edits + skipped AS edits").where("place < size").withColumn(
            "next", F.expr("substr(letters, place + 1, 1)"))
        reached = saved(moves.join(edges.where(F.col("depth") == depth).drop("depth"), "node").where(
            "letter = next OR edits = 0 AND letter > next").selectExpr(
            "letters", "n", "size", "place + 1 AS place", "concat(node, letter) AS node",
            "edits + int(letter <> next) AS edits", "ends").where(
            "place < size OR edits = 1 AND ends > 0").withColumn("found", found), "trie-states", "found")
        pairs = pairs.union(reached.where("found"))
    name = "if(node > '>', {0}, reverse({0}))"
    return pairs.selectExpr(f"{name.format('letters')} AS word", "n", f"{name.format('substr(node, 2)')} AS near", "ends AS near_n")


def _gaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word a row for each letter: the hash of the word without it; and a row with ``gap`` -1 for the whole word."""
    for batch in batches:
        for word_id, word in zip(batch["id"], batch["word"]):
            codes = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.int64)
            whole, without = hash_without_each(codes)
            yield pd.DataFrame({
                "id": word_id, "gap": np.arange(-1, len(codes)), "letter": np.append(0, codes),
                "rest": np.append(whole, without).view(np.int64), "last": np.append(False, np.append(codes[1:] != codes[:-1], True)),
                "walked": len(codes) <= WALKED_CHARS})


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs of words one edit apart of which one is too long to walk, each pair once.

    Two words that differ in one letter are equal without it; if one has a letter more, it equals
    the other without that letter.  So hashes of each word without each letter are joined.
    """
    words = words.where(F.length("word") >= WALKED_CHARS).withColumn("id", F.xxhash64("word"))
    gaps = words.mapInPandas(_gaps, "id long, gap int, letter long, rest long, last boolean, walked boolean")
    whole = gaps.where("gap < 0").select("rest", F.col("id").alias("near_id"))
    own = gaps.where("gap >= 0 AND NOT walked")
    other = own.select("gap", "rest", F.col("letter").alias("near_letter"), F.col("id").alias("near_id"))
    pairs = own.join(other, ["gap", "rest"]).where("letter < near_letter").select("id", "near_id").union(
        own.where("last").join(whole, "rest").select("id", "near_id"))
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.join(words, "id").join(near, "near_id").select(_PAIR)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow the forms (``word``, ``root``) to their last one; each step doubles the distance covered."""
    while True:
        above = forms.select(F.col("word").alias("root"), F.col("root").alias("above"))
        forms = saved(forms.join(above, "root", "left").select(
            "word", F.coalesce("above", "root").alias("root"), F.isnotnull("above").alias("moved")), "roots")
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
        forms = forms.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """Group words (``word``, unique, and its count ``n``) with the ones they are probably misspellings of.

    Two words are near if exactly one letter is added, left out or changed between them.  A word's
    ``form`` is the near word with the largest count, of equal ones the first in code-point
    order, if it is at least twice as frequent; else it is null.  ``root`` is the last form that is
    reached from form to form, or the word itself.  Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near`` (near words) and ``form_n``.  Words of fewer than 5 letters are left out.
    """
    words = saved(words.where(F.length("word") >= LEAST_CHARS).select("word", F.col("n").cast("long")), "words")
    pairs = _walk(words.where(F.length("word") <= WALKED_CHARS)).union(_long_pairs(words))
    near = pairs.union(pairs.select("near", "near_n", "word", "n")).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    frequent = F.when(-F.col("best.rank") >= FORM_RATIO * F.col("n"), F.col("best"))
    found = saved(words.join(near, "word", "left").withColumn("best", frequent).select(
        "word", F.col("best.near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-F.col("best.rank")).alias("form_n")), "forms")
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
