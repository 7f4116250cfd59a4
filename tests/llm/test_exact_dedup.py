"""Exact deduplication against a plain dictionary of complete texts. All texts are made up for the tests."""

import hashlib
from collections import defaultdict

from barsmith.llm.exact_dedup import duplicate_texts, exact_duplicates, grouped

ODD = [(1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, None), (5, ""), (6, " \r\f\v"), (7, "x" * 300_000), (8, "x" * 300_000 + " "),
       (9, "é a"), (10, "éa"), (11, "ab"), (12, " a b "), (13, "solo"), (14, "a b")]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\v\f\r")].append((-len(text or ""), doc_id))
    out = {}
    for text, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(text.encode()).hexdigest()
        out |= {doc_id: (keep, len(members), doc_id == keep, digest) for _, doc_id in members}
    return out


def as_dict(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_odd_rows_and_a_clashing_column(spark):
    docs = spark.createDataFrame([(i, t, i, "y") for i, t in ODD], "doc_id long, text string, row long, root string")
    assert as_dict(exact_duplicates(docs.repartition(3))) == brute_force(ODD)


def test_one_row_stays_when_whole_rows_repeat(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    rows = exact_duplicates(docs).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in rows) == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_spilled_buckets_group_like_a_large_table():
    records = [(b"%d" % (i % 700), (i,)) for i in range(3000)]
    firsts = {}
    for content, ref, first in grouped(iter(records), table_bytes=2000):
        firsts.setdefault(content, set()).add(first)
    assert len(firsts) == 700 and all(len(f) == 1 for f in firsts.values())


def test_stored_documents(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
        assert as_dict(duplicate_texts(spark, f"{data_root}/{folder}")) == brute_force(docs)
