"""Source targets against a plain resharing loop, and the promises of the mix. All rows are made up for the tests."""

import math
import re
from collections import Counter, defaultdict

import pytest

from barsmith.llm.mixing import WEIGHTS, copies_of, mix_report, mixed, source_tilts


def plain_targets(sizes):
    """Shares by weight; what is above three times a source's size is reshared until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        shares = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / shares for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.mark.parametrize("folder,near", [("sf0.01", 0.02), ("odd", 0.02), ("sf0.1", 0.002)])
def test_stored_documents(spark, data_root, folder, near):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    size, source = {d.doc_id: words(d.text) for d in docs}, {d.doc_id: d.source for d in docs}
    total = defaultdict(int)
    for i, s in source.items():
        total[s] += size[i]
    target, taken = plain_targets(total), defaultdict(int)
    rows = mix_report(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(docs)
    for r in rows:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], total[s])
        assert r.target == pytest.approx(target[s], rel=1e-9)
        assert r.taken in {k * r.size for k in range(4)}
        taken[s] += r.taken
    for s in total:
        assert taken[s] == pytest.approx(target[s], rel=near), s


def test_odd_rows(spark):
    rows = [(1, "a b c", None, 1), (2, None, None, 1), (3, "", "x", 1), (4, " \n", "y", 2), (5, "w " * 90_000, "z", 3), (6, "a b", "z", 3), (6, "a b", "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    out = mixed(docs).select("doc.doc_id", "size", "copies").collect()
    assert sorted(r.doc_id for r in out) == [1, 2, 3, 4, 5, 6, 6]
    assert {r.copies for r in out if r.size == 0} == {0}
    assert copies_of(docs).columns == docs.columns


def test_empty_table_and_reruns(spark, data_root):
    assert mixed(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    first, again = (sorted(mixed(docs.repartition(n)).select("doc.doc_id", "copies").collect()) for n in (3, 7))
    assert first == again


def test_large_classes_are_dealt_in_shards(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "'one two' as text", "if(id % 3 = 0, 'a', 'b') as source")
    out = mixed(docs).groupBy("source", "target").sum("copies").collect()
    assert len(out) == 2
    for r in out:
        assert 2 * r["sum(copies)"] == pytest.approx(r.target, abs=20)


def test_rates_are_tilted_by_size(spark, data_root):
    """Rates against a plain bisection of the same condition: exponential in the size, up to three, and meeting the target."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text", "source").collect()
    counts = Counter((d.source, words(d.text)) for d in docs)
    counts.update({("short", 4): 900, ("short", 9): 500, (None, 700): 3, (None, 0): 2, ("blank", 0): 4})
    total = defaultdict(int)
    for (s, size), n in counts.items():
        total[s] += size * n
    target = plain_targets(total)
    by_size = spark.createDataFrame([(s, size, n) for (s, size), n in counts.items()], "source string, size long, n long")
    got = {r.source: r for r in source_tilts(by_size).collect()}
    assert got.keys() == total.keys()
    for s in total:
        own = [(size, n) for (of, size), n in counts.items() if of == s and size]
        assert got[s].target == pytest.approx(target[s])
        if not own or target[s] > 2.999 * total[s]:
            continue
        low, high = -50.0, 50.0
        for _ in range(200):
            tilt = (low + high) / 2
            taken = sum(size * n * min(3.0, math.exp(min(tilt * size, 9))) for size, n in own)
            low, high = (tilt, high) if taken < target[s] else (low, tilt)
        for size, _ in own:
            assert min(3.0, math.exp(min(got[s].tilt * size / got[s].scale, 9))) == pytest.approx(min(3.0, math.exp(min(tilt * size, 9))), rel=0.02, abs=0.001)
