import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from claimflow.llm.infilling import SkipList, fill_in_middle, original_text

SCHEMA = "doc_id long, text string, form int, source string"
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
#: Odd rows: null and empty texts, white space at every end, marks in the text, other planes, repeated rows, a long text.
TEXTS = [None, "", " \n\t", "one", " one", "one \x0b", "a  b\n\nc ", "has <S> in it", "<", "<P", "été 𝒳𝒴 naïve x 中文 字", "word " * 30_000]


def _expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    assert "".join(units) == text
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_words_and_come_back(spark):
    rows = [(i, text, 7, "s") for i in range(0, 12 * len(TEXTS), len(TEXTS)) for i, text in enumerate(TEXTS, i)]
    rows += [(None, "a b c", 7, None), rows[4], rows[4]]
    found = fill_in_middle(spark.createDataFrame(rows, SCHEMA)).withColumn("again", original_text()).collect()
    assert [(r.doc_id, r.source) for r in found] == [(r[0], r[3]) for r in rows]
    for row, (doc_id, text, _, _) in zip(found, rows):
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output) == _expected(doc_id, text)
        assert row.again == (text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_other_marks_may_hold_special_characters(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("f(x) = [<P>] | 1").alias("text"))
    marks = ("[|(", "[|)", "[|*")
    found = fill_in_middle(docs, marks=marks, infill_percent=100).withColumn("again", original_text(marks=marks))
    assert found.where("form <> 'plain' AND again = text").count() == 50


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_skip_list_finds_every_rank():
    points = np.random.default_rng(5).integers(1, 30, 3000)
    units, before = SkipList(points), np.append(0, np.cumsum(points))
    assert len(units.lanes) > 4
    assert [units.points_before(rank) for rank in range(3001)] == before.tolist()
