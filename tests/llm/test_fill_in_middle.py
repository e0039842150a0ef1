import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import scale_dir
from wxroll.llm import fill_in_middle as fim

# Made-up texts with line feeds, parts of marks, whole marks and characters of several bytes.
TEXTS = st.lists(st.sampled_from(["\n", "a", "é", "漢", "😀", "<", "<P", ">", "P>", "\r", "\x00", " b c"]), max_size=40).map("".join)
DRAWS = st.tuples(*[st.integers(0, 2**32 - 1)] * 4)


def expected(doc_id, text):
    """The same result put together from whole strings."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=400, deadline=None)
@given(TEXTS, DRAWS)
def test_texts_are_restored_exactly(text, draws):
    output, form, *_ = fim.fill_in_middle(text, draws, 100, 50)
    assert (form == "plain") == (not text or bool(re.search("<[PSM]>", text)))
    assert fim.restore(output.encode(), form).decode() == text


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_every_document(spark, sf):
    docs = spark.read.parquet(f"{scale_dir(sf)}/documents.parquet").select("doc_id", "text").collect()
    rows = fim.run_fill_in_middle(spark, scale_dir(sf)).collect()
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    wanted = [(i, *(e := expected(i, x))[:4], sha(e[4]), sha(x or "")) for i, x in docs]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, wanted))
    assert {r.form for r in rows} >= {"psm", "spm"}


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "one\ntwo", "x"), (None, "one\ntwo", "x"), (2, "a <S> b", "x"), (3, "long line " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fill string")
    found = fim.with_fill_in_middle(docs)
    assert found.columns == ["doc_id", "text", "fill"]
    back = found.select("text", fim.restored_text(found["fill.text"], found["fill.form"]).alias("back"), "fill.form").collect()
    assert all((r.text or "") == r.back for r in back)
    assert [r.form == "plain" for r in back] == [True, True, False, False, True, False]
    assert back[2] == back[3]
    assert fim.with_fill_in_middle(docs.limit(0)).count() == 0


def test_rates(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "'a\nb\nc' as text")
    forms = [r.form for r in fim.with_fill_in_middle(docs, rate=50, spm_rate=0).select("fill.form").collect()]
    assert set(forms) == {"plain", "psm"} and 140 < forms.count("plain") < 260
