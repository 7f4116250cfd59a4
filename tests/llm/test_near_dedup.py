"""Near duplicates against all pairs that share a shingle. The small texts are made up for the tests."""

from collections import Counter, defaultdict

from barsmith.llm import near_dedup
from barsmith.llm.near_dedup import near_duplicate_texts, near_duplicates


def shingle_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def all_pairs(rows, percent=85):
    sets = {i: shingle_set(t) for i, t in rows}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, s in sets.items():
        common = Counter(j for x in s for j in holders[x] if j < i)
        for j, n in common.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                component[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_stored_documents(spark, data_root, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 5)
    for folder in ("odd", "sf0.1"):
        rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_texts(spark, f"{data_root}/{folder}").collect()}
        expected = all_pairs(rows)
        assert {i: (got[i], expected[i]) for i in expected if got.get(i) != expected[i]} == {}


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a  B"), (6, "a b c d e"), (7, long), (8, long + " end"), (9, "a b c d e f"), (10, "é")]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, key int")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()} == all_pairs(rows)
    again = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c d"), (2, "c d"), (None, "a b"), (3, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(again).collect()) == [
        (0, None, True), (1, 1, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_lower_similarity(spark):
    """Pairs of 100 words with a changed end share 80 to 84 % of their shingles, or just less than 80 %."""
    rows = []
    for i in range(0, 600, 2):
        words = [f"{i}w{k}" for k in range(100)]
        changed = 8 + i // 2 % 4
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:-changed] + [f"{i}x{k}" for k in range(changed)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = all_pairs(rows, 80)
    assert len({c for _, c in expected.values()}) < len({c for _, c in all_pairs(rows).values()})
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, similar_percent=80).collect()} == expected
