"""Secret scans against a plain reading of each text. All credentials are made up for the tests."""

import collections
import math
import re

import pytest

from recordsmith.llm import secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
UPPER = "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"
MIXED = "q7Gz0Lk2VxP9aWm4RtY8bNc3"
TEXTS = [
    None, "", "nothing here", "é😀 Token : 'abc123DEF' and API_KEY=short, apikey=longer_one.", "token=token:abcdefgh", "secret=api:abcdefgh",
    "AKIA" + "A1" * 8, "AKIA" + "A1" * 7 + "B", "AKIAAKIA" + "Z9" * 9 + " AKIA", "0f" * 12, "0f" * 11 + "0 " + "ab12" * 9 + "g", f"key {UPPER} stands alone",
    f"password = {'0a1b2c3d' * 5}", f"😀{MIXED}, {MIXED}", "anunbelievablylongwordwithoutanydigits/and/a/path", "12345678901234567890123456789",
    "123e4567-e89b-12d3-a456-426614174000", "EXAMPLE" + MIXED, "a1" * 15, "x" * 30_000 + " " + MIXED + " y" * 30_000, "AbC9" * 5_000 + MIXED,
]


def known_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return found + [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]


def entropy(text):
    return -sum(n / len(text) * math.log2(n / len(text)) for n in collections.Counter(text).values())


def all_spans(text):
    found = known_spans(text)
    for place, c in enumerate(secret_scan.CLASSES, 3):
        for m in re.finditer(f"[{c.alphabet}]{{20,}}", text):
            windows = {m[0][i:i + 20] for i in range(len(m[0]) - 19)}
            if not any(re.search(p, m[0]) for p in secret_scan.ALLOWED) and max(map(entropy, windows)) >= c.bits:
                found.append((m.start(), place, c.kind, m.end()))
    inside = lambda s: any(o[1] < s[1] and o[0] <= s[0] and o[3] >= s[3] for o in found)
    return [(kind, a, b, text[a:b]) for a, place, kind, b in sorted(s for s in found if s[1] < 3 or not inside(s))]


@pytest.fixture(scope="module")
def rows(spark):
    table = spark.createDataFrame([(i, t, "kept", "old") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, None)], "id long, text string, kind string, secrets string")
    return secret_scan.find_secrets(table).collect()


def test_spans_equal_a_plain_reading(rows):
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert [tuple(s) for s in row.secrets] == all_spans(row.text or ""), row.text
        assert list(row.asDict()) == ["id", "text", "kind", "secrets"]


def test_random_strings_are_found_and_plain_ones_are_not(rows):
    kinds = {row.id: [s.kind for s in row.secrets] for row in rows}
    assert kinds[11] == ["random_hex"] and kinds[13] == ["random_text"] * 2 and kinds[19] == kinds[20] == ["random_text"]
    assert not any(kinds[i] for i in (0, 1, 2, 14, 16, 17)) and kinds[15] == kinds[18] == ["hex"]


def test_stored_documents_and_native_plan(spark, sf001):
    found = secret_scan.secrets_job(spark, sf001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in found.collect():
        spans = all_spans(texts.pop(row.doc_id))
        assert row.spans == ",".join(f"{k}:{a}:{b}" for k, a, b, _ in spans)
        assert row.n_assign == sum(s[0] == "assign" for s in spans) and row.n_hex == sum(s[0] == "hex" for s in spans)
    assert not texts


def test_empty_table(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "text string")).count() == 0
