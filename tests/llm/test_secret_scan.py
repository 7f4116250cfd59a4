"""The secret scan against every expression searched in every text. All credentials are made up for the tests."""

import hashlib
import random
import re

import pytest

from barsmith.llm.secret_scan import RULES, document_secrets, found_secrets, secret_spans, trigram_query

KEYS = ["assign", "access", "hex"]
PATTERNS = [
    (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    (r"AKIA[A-Z0-9]+", 0, 16), (r"[0-9a-f]+", 0, 32)]


def plain(text):
    found = [(m.start(), i, m.end()) for i, (pattern, group, least) in enumerate(PATTERNS) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(KEYS[i], start, end) for start, i, end in sorted(found)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_documents(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    got = document_secrets(spark, tables).collect()
    assert len(got) == len(texts) and sum(r.n_assign for r in got) > 0
    for r in got:
        wanted = plain(texts[r.doc_id])
        listed = ["%s:%d:%d" % w for w in wanted]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(w[0] == k for w in wanted) for k in KEYS)
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_pieces_of_secrets_in_any_order():
    pieces = ["password", "PassWd", "toKen", "toKen", "ſecret", "api_key", "apikey", '"', "'", " ", ":", "=", "abcdefgh", "x1/+_.=-", "\n", "AKIA", "ABCDEFGHIJKL", "0123456789abcdef", "é", "😀", "-----BEGIN ",
              "RSA PRIVATE KEY-----", "ghp_", "a" * 36, "\0"]
    dice = random.Random(5)
    texts = ["".join(dice.choices(pieces, k=dice.randrange(12))) for _ in range(20_000)]
    for text, found in zip(texts, found_secrets(texts)):
        assert [(k, a, b) for a, b, k in found if k in KEYS] == plain(text)
        everywhere = sorted((m.start(), i, m.end()) for i, rule in enumerate(RULES) for m in re.finditer(rule.pattern, text, re.ASCII) if len(m[rule.group]) >= rule.least)
        assert found == [(a, b, RULES[i].kind) for a, i, b in everywhere]


def test_trigrams_that_a_match_must_hold():
    assert trigram_query("AKIA[A-Z0-9]+") == [[frozenset({b"aki", b"kia"})]]
    assert trigram_query("(abc|abcd)x?[0-9]*(?:key)+") == [[frozenset({b"abc"})], [frozenset({b"key"})]]
    assert trigram_query("[0-9a-f]+") == trigram_query("(?:key)*") == trigram_query("(abc|d)") == []


def test_odd_rows(spark):
    long = "x " * 3_000_000 + "token=abcdefgh"
    rows = [(1, None, "a"), (1, "", "b"), (None, "token: 12345678", "c"), (2, long, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = sorted((str(r.doc_id), [tuple(s) for s in r.secrets]) for r in secret_spans(docs).collect())
    assert got == [("1", []), ("1", []), ("2", [("assign", 6_000_000, 6_000_014)]), ("None", [("assign", 0, 15)])]
    assert secret_spans(docs.limit(0)).count() == 0
