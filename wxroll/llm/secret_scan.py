"""Finds secrets in texts: known shapes, and literals that source code or settings give to a telling name.

Three patterns find secrets by their shape alone. Beside them, assignments are read as pairs of a name and what
it is given: quoted literals, other names, or several of these joined by ``+``. A name passes its literals on to
later names that use it, so a password is also found where only its constant holds the text. A literal is reported
if its own look and the most telling name it reaches score high enough together.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.llm.storage import read_table, ship_package

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")
SPANS = "array<struct<kind:string,start:long,end:long>>"

QUOTED = r'''"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`'''
# A name, closing quotes or brackets, perhaps a type, an operator, and terms joined by plus signs.
ASSIGNMENT = re.compile(
    rf"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["'\]]{{0,2}}+(?:[ \t]*+:[ \t]*+[A-Za-z_][\w.]*+(?=[ \t]*+=))?+[ \t]*+(?::=|=>|=(?!=)|:(?!:))[ \t]*+"""
    rf"""((?:{QUOTED}|[A-Za-z_$][\w$.]*+)(?:[ \t]*+\+[ \t]*+(?:{QUOTED}|[A-Za-z_$][\w$.]*+))*+)"""
)
TERM = re.compile(rf"{QUOTED}|[A-Za-z_$][\w$.]*+")
# A whole line of a settings file, where values need no quotes; and a tagged value.
SETTING = re.compile(r"^[ \t]*+(?:export[ \t]++)?([A-Za-z_][\w.-]*+)[ \t]*+[=:][ \t]*+([^\s\"'`#;,(){}\[\]]++)[ \t\r]*+$", re.MULTILINE)
TAGGED = re.compile(r"<([A-Za-z_][\w.-]*+)>([^<>\s]++)</\1>")

WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# How much the words of a name tell about a secret.
TELLING = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.7, "secret": 0.9, "credential": 0.9, "credentials": 0.9,
    "token": 0.8, "apikey": 1.0, "key": 0.5, "auth": 0.4, "api": 0.3, "private": 0.4, "access": 0.3, "signing": 0.4, "encryption": 0.4, "bearer": 0.5,
    "url": -0.8, "uri": -0.8, "path": -0.8, "file": -0.8, "name": -0.6, "id": -0.4, "field": -0.8, "label": -0.8, "hint": -0.8, "type": -0.8,
    "length": -0.8, "count": -0.8, "prompt": -0.8, "header": -0.6, "public": -0.8, "expiry": -0.8, "placeholder": -0.8, "message": -0.8,
}
# Values that stand for a secret which is kept elsewhere.
STAND_IN = re.compile(r"(?i)^(?:.*(?:\$\{|\{\{|%\(|<|example|placeholder|change.?me|redacted|your[_-]).*|(.)\1*|none|null|true|false|undefined)$")
THRESHOLD = 1.0


def telling(name: str) -> float:
    """How strongly a name suggests a secret: the sum over its words, 1 for a plain ``password``."""
    return sum(TELLING.get(word.lower(), 0.0) for word in WORDS.findall(name))


def secretive(value: str) -> float:
    """How much a literal looks like a secret, from -1 to 0.8: the variety of its characters and their kinds.

    Short values, stand-ins and plain words stay below what a name can make up for.
    """
    if len(value) < 6 or STAND_IN.match(value):
        return -1.0
    counts = Counter(value[:200])
    variety = -sum(n / counts.total() * log2(n / counts.total()) for n in counts.values())
    kinds = sum(bool(re.search(x, value)) for x in ("[a-z]", "[A-Z]", "[0-9]", r"[^\sA-Za-z0-9]"))
    return 0.1 * min(variety, 5) + 0.2 * (kinds - 1) - 0.3 - 0.1 * len(re.findall(r"\s", value[:200]))


def assignments(text: str) -> list[tuple[int, str, list]]:
    """Where names are assigned, their text, and what they are given: places of literals, and other names."""
    found = []
    for match in ASSIGNMENT.finditer(text):
        terms = [(x.start() + match.start(2), x.end() + match.start(2), x.group()) for x in TERM.finditer(match.group(2))]
        found.append((match.start(), match.group(1), [(a + 1, b - 1) if x[0] in "\"'`" else x for a, b, x in terms]))
    for pattern in (SETTING, TAGGED):
        found += [(x.start(1), x.group(1), [x.span(2)]) for x in pattern.finditer(text) if telling(x.group(1)) > 0]
    return sorted(found, key=lambda x: x[0])


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """The places of literals that reach a telling name, directly or through other names.

    A name that is used means its latest assignment before. Scores go back from each assignment to what it was
    given, last assignment first, so one pass suffices however long the chains are.
    """
    found, latest, used = assignments(text), {}, []
    for number, (_, name, given) in enumerate(found):
        used.append([latest.get(x) if isinstance(x, str) else x for x in given])
        latest[name] = number
    reached, places = [telling(name) for _, name, _ in found], {}
    for number in reversed(range(len(found))):
        for source in used[number]:
            if isinstance(source, tuple):
                places[source] = max(places.get(source, 0.0), reached[number])
            elif source is not None:
                reached[source] = max(reached[source], reached[number])
    return [(a, b) for (a, b), score in places.items() if score > 0 and score + secretive(text[a:b]) >= THRESHOLD]


def outside(spans: list[tuple[int, int]], within: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that none of ``within`` covers."""
    starts, ends = [], []
    for a, b in sorted(within):
        starts.append(a)
        ends.append(max(b, ends[-1] if ends else 0))
    return [(a, b) for a, b in spans if not (i := bisect_right(starts, a)) or ends[i - 1] < b]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of a text as kind, start and end (in characters), by start.

    ``assign``, ``access`` and ``hex`` are the shapes; ``literal`` are assigned literals that no shape covers.
    """
    if not text:
        return []
    spans = [("assign", *x.span()) for x in ASSIGN.finditer(text) if len(x.group(1)) >= 6]
    spans += [("access", *x.span()) for x in ACCESS.finditer(text)]
    spans += [("hex", *x.span()) for x in HEX.finditer(text)]
    spans += [("literal", a, b) for a, b in outside(assigned_secrets(text), [x[1:] for x in spans])]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def with_secrets(docs: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """Adds the secrets of each whole text as an array of spans ``output``, in characters, ends exclusive.

    Null and empty texts have none. Other columns stay; one named ``output`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(text)] for text in texts], dtype=object)

    return docs.withColumn(output, scan(F.col(text)))


def listed(spans: Column) -> Column:
    """Spans as text, such as ``hex:10:42,access:50:70``."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: how many secrets of each shape, a digest of their places, and the places of all."""
    found, spans = with_secrets(read_table(spark, folder, "documents").select("doc_id", "text")), F.col("secrets")
    counts = [F.expr(f"size(filter(secrets, x -> x.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    shapes = listed(F.filter(spans, lambda x: x["kind"] != "literal"))
    return found.select("doc_id", *counts, F.sha2(shapes.cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"))
