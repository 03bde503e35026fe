import random
import re
from collections import Counter

from claimflow.llm import spelling

SCHEMA = "doc_id long, text string, word string"


def _near(a, b):
    """Whether one letter added, left out or changed makes one word of the other."""
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and (a[same + 1:] == b[same:] or len(a) == len(b) and a[same + 1:] == b[same + 1:])


def _expected(counts):
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and _near(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None))
    return rows


def test_variants_equal_those_of_all_pairs(spark):
    """Made-up words of few letters, so that many are one edit apart, and some too long to walk."""
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))) for _ in range(500)}
    for size in (31, 32, 33, 60, 5000):
        base = "".join(rng.choice("xyÿ") for _ in range(size))
        for place in (0, 1, size // 2, size - 1):
            words |= {base, base[:place] + base[place + 1:], base[:place] + "q" + base[place + 1:], base[:place] + "r" + base[place:]}
    counts = {word: rng.choice([3, 4, 7, 20, 50]) for word in words}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n int")).collect()
    assert len(found) == len(counts)
    assert set(map(tuple, found)) == _expected(counts)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["House HOUSE, house2house\nÉtage étage étage", "Étage-ÉTAGE abcd abcd abcd", None, "", "ab" * 40_000, "x1x"]
    docs = spark.createDataFrame([(i % 2, text, "clash") for i, text in enumerate(texts)] * 2, SCHEMA)
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run)
                       for text in texts * 2 for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    found = dict(map(tuple, spelling.count_words(spelling.word_runs(docs)).collect()))
    assert found == {word: n for word, n in expected.items() if n > 2 and len(word) > 4}


def test_empty_table(spark):
    assert spelling.group_variants(spelling.count_words(spelling.word_runs(spark.createDataFrame([], SCHEMA)))).count() == 0
