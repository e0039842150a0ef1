import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import scale_dir
from wxroll.llm import secret_scan

# All credentials in these tests are made up.
PARTS = ["password", "API_key", "apikey", "token", "ſecret", "toKen", '"', "'", " ", "=", ":", "AKIA", "ABCD1234EFGH5678", "abc123", "0123456789abcdef" * 2, "é", "\n", "x", "AKIAX"]


def shapes(text):
    """The three shapes, read character by character of the rule: first matches, then those long enough."""
    text = text or ""
    letters = lambda word: "".join(f"[{x}{x.upper()}]" if x.isalpha() else x for x in word)
    names = "|".join(map(letters, ("password", "passwd", "secret", "token", "api_?key")))
    assign = rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [x[2] for x in sorted(found)]


def literals(text):
    return [text[a:b] for kind, a, b in secret_scan.find_secrets(text) if kind == "literal"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=30).map("".join))
def test_shapes(text):
    assert [":".join(map(str, x)) for x in secret_scan.find_secrets(text) if x[0] != "literal"] == shapes(text)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("val s = \"Tr0ub4dor&3\"\nval other = s\ndb.connect(user)\ndbPassword = other", ["Tr0ub4dor&3"]),
        ("part = 'a8Kq!'\nsigningKey = part + 'zX93#pWq7'", ["zX93#pWq7"]),
        ('{"user": "anna", "privateKey": "q8#Lm2$Vx0"}', ["q8#Lm2$Vx0"]),
        ('const dbPwd: string = "h7!Gk29d"', ["h7!Gk29d"]),
        ("export DB_PWD=h7!Gk29d\nDB_HOST=db17.example.org", ["h7!Gk29d"]),
        ("<passphrase>h7!Gk29d</passphrase>", ["h7!Gk29d"]),
        ('user["pwd"] = "h7!Gk29d"', ["h7!Gk29d"]),
        ('s = "Tr0ub4dor&3"\ns = "plain"\npwd = s', []),
        ('pwd = "${DB_PWD}"\npwd = "changeme"\npwd = "********"\npwd = getenv("DB_PWD_17")', []),
        ('pwdLabel = "Enter 8 signs!"\ntitle = "h7!Gk29d"\nThe key: "a walk in the park"', []),
        ("It was late. He said: 'The key is under the mat', and left.", []),
        ("pwd: required", []),
    ],
)
def test_assigned_literals(text, found):
    assert literals(text) == found


def test_shapes_are_not_reported_twice():
    text = 'password = "h7Gk29dQ"'
    assert [x[0] for x in secret_scan.find_secrets(text)] == ["assign"]


@pytest.mark.parametrize("part", ["a", " ", "a ", 's = s + "ab"\n', 'x="', "a:", "token ", "'", '"\\', "a.", "<a>", "pwd=x\n", "\t\n"])
def test_time_stays_in_proportion(part):
    start = time.process_time()
    secret_scan.find_secrets(part * 100_000)
    assert time.process_time() - start < 5


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_every_document(spark, sf):
    texts = {str(r.doc_id): r.text for r in spark.read.parquet(f"{scale_dir(sf)}/documents.parquet").collect()}
    rows = secret_scan.run_secrets(spark, scale_dir(sf)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = shapes(texts[str(row.doc_id)])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(x.startswith(k) for x in spans) for k in ("assign", "access", "hex")]


def test_odd_rows(spark):
    rows = [(1, None, 5), (1, "", 5), (None, "pwd = 'h7!Gk29d'", 5), (None, "pwd = 'h7!Gk29d'", 5)]
    found = secret_scan.with_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets int"))
    assert found.columns == ["doc_id", "text", "secrets"]
    assert [len(r.secrets) for r in found.collect()] == [0, 0, 1, 1]
    assert secret_scan.with_secrets(found.drop("secrets").limit(0)).count() == 0
