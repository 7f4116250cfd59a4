"""Repeated passages against a plain table of every window. The small texts are made up for the tests."""

import hashlib
import random

import pyarrow as pa

from barsmith.llm import repeated_text
from barsmith.llm.repeated_text import repeated_passages, without_repeats


def every_window(rows, window=100):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1):
            w = data[i:i + window]
            if w in seen:
                gone[i:i + window] = b"\1" * window
            seen.add(w)
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return out


def test_stored_documents(spark, data_root):
    for folder in ("odd", "sf0.01"):
        rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
        got = {r.doc_id: tuple(r[1:]) for r in repeated_passages(spark, f"{data_root}/{folder}").collect()}
        expected = every_window(rows)
        assert {i: (got[i], expected[i]) for i in expected if got.get(i) != expected[i]} == {}


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BATCH_BYTES", 1000)
    line = "".join(chr(65 + i * i % 57) for i in range(140))
    rows = [(5, line), (3, "x" + line + "y"), (1, None), (2, ""), (4, "ab" * 400), (6, line[:99]), (7, line[:100]), (8, "é" + line[20:130] + "é"),
            (9, "".join(str(i) for i in range(3000)) + line), (10, "0" + "".join(str(i) for i in range(3000)))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in without_repeats(docs.repartition(3)).collect()}
    assert got == every_window(rows)
    twice = spark.createDataFrame([(1, line), (1, line), (None, line)], "doc_id long, text string")
    assert {r.n_removed for r in without_repeats(twice).collect()} == {0}
    assert without_repeats(docs.limit(0)).count() == 0


def test_lists_of_any_length_find_the_same_windows(monkeypatch):
    """Runs of a few anchors, each anchor with many texts that agree in part."""
    choice = random.Random(3)
    rows = []
    for digit in (1, 2, 3, 9):
        shared = bytes(choice.randrange(97, 123) for _ in range(130))
        for doc_id in range(digit * 7):
            cut = choice.randrange(0, 28)
            rows.append((digit, doc_id, 10 * digit * 100, b"%03d" % doc_id + shared[cut:cut + 100 + choice.randrange(0, 9)]))

    def removed(runs):
        monkeypatch.setattr(repeated_text, "LISTED_RUNS", runs)
        batches = [pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i:i + 11]), repeated_text._EDGES.types)], schema=repeated_text._EDGES)
                   for i in range(0, len(rows), 11)]
        found = pa.Table.from_batches(list(repeated_text._edge_windows(iter(batches))), repeated_text._RUNS)
        found = found.sort_by([(c, "ascending") for c in ("digit", "content", "id", "start")])
        spans = pa.Table.from_batches(list(repeated_text._compared(False)(iter(found.to_batches(max_chunksize=13)))), repeated_text._SPANS)
        return {(r["id"], at) for r in spans.to_pylist() for at in range(r["start"], r["start"] + r["count"])}

    assert removed(8000) and removed(8000) == removed(5) == removed(20)
