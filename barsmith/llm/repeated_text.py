"""Passages that repeat, found by a depth-limited radix sort of text positions.

A suffix matters only through its first ``WINDOW`` bytes, so positions are
sorted by that many bytes and no further; positions that are still equal then
are exactly the repeated windows. The sort goes by most significant digits:

1. The first digit of a window is its anchor, the ``GRAM`` bytes in it whose
   hash is smallest. Neighbouring windows share their anchor, so they travel
   as one run, and runs without an equal anchor elsewhere are done.
2. The second digit is the content of the whole run. All windows of a run that
   equals an earlier run are repeats.
3. Only where runs agree in the anchor but not as a whole, at the edges of
   repeated passages, are the windows themselves the last digit. The bytes of
   such runs travel, and their windows are listed where runs of one anchor
   meet. Anchors with too many runs for one list are listed in parts, and the
   windows that each part has left go on to be compared one by one.

Digits are compared by 64-bit hashes of their bytes, two of them where runs
or windows decide what is removed. Every task first settles the repeats among
its own texts, so a passage that many texts share stays small in the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.store import null_safe, read_table, stored

WINDOW = 100
GRAM = 20
BATCH_BYTES = 4 << 20
LISTED_RUNS = 8_000
PLACE_BITS = np.uint64(24)

_RANDOM = np.random.default_rng(7)
_LETTERS = _RANDOM.integers(0, 1 << 63, (2, 256), dtype=np.uint64)
_BASES = [int(b) | 5 for b in _RANDOM.integers(1 << 62, 1 << 63, 2, dtype=np.uint64)]
_POWERS: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64, kept for the next batch."""
    for which, known in _POWERS.items():
        if which[0] == base and len(known) >= count:
            return known[:count]
    steps = np.full(count, base & (2**64 - 1), np.uint64)
    steps[0] = 1
    _POWERS[base, 0] = np.multiply.accumulate(steps)
    return _POWERS[base, 0]


class Hashes:
    """Hashes of any stretches of one byte buffer, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray, which: int):
        base = _BASES[which]
        self._back = _powers(pow(base, -1, 2**64), len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[which][data] * _powers(base, len(data)), out=self._sums[1:])

    def of(self, start: np.ndarray, length) -> np.ndarray:
        x = (self._sums[start + length] - self._sums[start]) * self._back[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))

    def every(self, length: int) -> np.ndarray:
        x = (self._sums[length:] - self._sums[:-length]) * self._back[:len(self._sums) - length]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor in texts that stand one after the other in ``data``.

    ``ends`` holds for every byte the end of its text. Returns the anchor's
    hash, the hash of the run's content, its first window and how many it has.
    """
    if len(data) < WINDOW:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    hashes = Hashes(data, 0)
    places = np.arange(len(data) - GRAM + 1, dtype=np.uint64)
    least = (hashes.every(GRAM) >> PLACE_BITS << PLACE_BITS) | places
    span, width = WINDOW - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    start = np.flatnonzero(np.arange(WINDOW, len(data) + 1) <= ends[:len(data) - WINDOW + 1])
    if not len(start):
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    anchor = (least[start] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)])
    count = np.diff(np.r_[first, len(start)])
    begin = start[first]
    return hashes.of(anchor[first], GRAM), Hashes(data, 1).of(begin, count + WINDOW - 1), begin, count


_RUNS = pa.schema([("settled", pa.bool_()), ("digit", pa.int64()), ("content", pa.int64()), ("id", pa.int64()), ("start", pa.int64()), ("count", pa.int64())])
_SPANS = pa.schema([("edge", pa.bool_()), ("digit", pa.int64()), ("id", pa.int64()), ("start", pa.int64()), ("count", pa.int64())])
_EDGES = pa.schema([("digit", pa.int64()), ("id", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary())])


def _repeats(new: np.ndarray, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which sorted rows stand at a later place than the first row of their content; ``new`` marks those first rows."""
    moved = np.cumsum(np.r_[False, (ids[1:] != ids[:-1]) | (start[1:] != start[:-1])][:len(ids)])
    return moved > moved[new][np.cumsum(new) - 1]


def _new_contents(digit: np.ndarray, content: np.ndarray) -> np.ndarray:
    return np.r_[True, (digit[1:] != digit[:-1]) | (content[1:] != content[:-1])][:len(digit)]


def _settled(digit, content, ids, start, count, open_digit=None) -> pa.RecordBatch:
    """Rows of one batch. Repeats inside it are settled, as they go whatever other texts hold, and neighbours among them are joined.

    With ``open_digit`` first rows are needed further on only where it is true.
    """
    order = np.lexsort((start, ids, content, digit))
    digit, content, ids, start, count = (x[order] for x in (digit.view(np.int64), content.view(np.int64), ids, start, count))
    repeat = _repeats(_new_contents(digit, content), ids, start)
    left = ~repeat if open_digit is None else ~repeat & open_digit[order]
    gone = np.flatnonzero(repeat)[np.lexsort((start[repeat], ids[repeat]))]
    i, begin, n = ids[gone], start[gone], count[gone]
    first = np.flatnonzero(np.r_[True, (i[1:] != i[:-1]) | (begin[1:] > (begin + n)[:-1])][:len(gone)])
    joined = i[first], begin[first], (begin + n)[np.r_[first[1:], len(gone)][:len(first)] - 1] - begin[first]
    spread = digit[gone][first]  # only decides which task passes the row on
    columns = [np.r_[np.ones(len(first), bool), np.zeros(left.sum(), bool)], np.r_[spread, digit[left]], np.r_[spread, content[left]],
               *[np.r_[a, b[left]] for a, b in zip(joined, (ids, start, count))]]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RUNS.types)], schema=_RUNS)


def _joined_texts(ids: list, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as byte buffers of bounded size, with each byte's text end, and the texts' ids and starts.

    A text longer than a buffer goes in parts that overlap by one window less a byte.
    """
    part_ids, parts, offsets, held = [], [], [], 0

    def flush():
        lengths = np.array([len(p) for p in parts])
        stops = np.cumsum(lengths)
        return (np.frombuffer(b"".join(parts), np.uint8), np.repeat(stops, lengths), np.array(part_ids, np.int64),
                stops - lengths, np.array(offsets, np.int64))

    for doc_id, text in zip(ids, texts):
        for at in range(0, max(len(text) - WINDOW + 1, 0), BATCH_BYTES):
            part = text[at:at + BATCH_BYTES + WINDOW - 1]
            part_ids.append(doc_id)
            parts.append(part)
            offsets.append(at)
            held += len(part)
            if held >= BATCH_BYTES:
                yield flush()
                part_ids, parts, offsets, held = [], [], [], 0
    if parts:
        yield flush()


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, ends, ids, begins, offsets in _joined_texts(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            digit, content, start, count = runs(data, ends)
            text = np.searchsorted(begins, start, side="right") - 1
            yield _settled(digit, content, ids[text], start - begins[text] + offsets[text], count)


def _compared(edges: bool):
    """Goes through sorted rows and returns repeats, and with ``edges`` also first rows whose digit others share."""
    def go(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the last row with a new content: digit, content, id, start, count, and whether it is known to share its digit
        for batch in batches:
            settled, *columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            yield _spans(False, *[c[settled] for c in (columns[0], *columns[2:])])
            columns = [c[~settled] for c in columns]
            if not len(columns[0]):
                continue
            shared_before = False
            if last is not None:
                columns = [np.r_[[v], c] for v, c in zip(last[:5], columns)]
                shared_before = last[5]
            digit, content, ids, start, count = columns
            new = _new_contents(digit, content)
            repeat = _repeats(new, ids, start)
            yield _spans(False, digit[repeat], ids[repeat], start[repeat], count[repeat])
            first = np.flatnonzero(new)
            same = digit[first][1:] == digit[first][:-1]
            shared = np.r_[shared_before, same] | np.r_[same, False]
            if edges:
                done = first[:-1][shared[:-1]]
                yield _spans(True, digit[done], ids[done], start[done], count[done])
            last = (*[c[first[-1]] for c in columns], bool(shared[-1]))
        if edges and last is not None and last[5]:
            yield _spans(True, *[np.array([v]) for v in (last[0], *last[2:5])])

    return go


def _spans(edge: bool, digit, ids, start, count) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), edge)), *map(pa.array, (digit, ids, start, count))], schema=_SPANS)


def _edge_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed runs of each text."""
    for batch in batches:
        for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2)):
            digit, begin, count = (spans.values.field(k).to_numpy() for k in range(3))
            parts = [text[b:b + n + WINDOW - 1] for b, n in zip(begin.tolist(), count.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(digit), pa.array(np.full(len(digit), doc_id)), pa.array(begin), pa.array(parts, pa.binary())], schema=_EDGES)


def _edge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares all windows of runs that come sorted by digit, in lists of bounded length."""
    held, before = None, None  # rows not yet listed, and the digit that the last list left unfinished

    def listed(rows: pa.Table, unfinished) -> pa.RecordBatch:
        parts = rows["bytes"].to_pylist()
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        data = np.frombuffer(b"".join(parts), np.uint8)
        count = lengths - WINDOW + 1
        row = np.repeat(np.arange(len(parts)), count)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(np.cumsum(lengths) - lengths, count) + inside
        digit = rows["digit"].to_numpy()
        return _settled(*[Hashes(data, k).of(at, WINDOW) for k in (0, 1)], rows["id"].to_numpy()[row], rows["start"].to_numpy()[row] + inside,
                        np.ones(len(row), np.int64), np.isin(digit, [d for d in (before, unfinished) if d is not None])[row])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        while held.num_rows >= LISTED_RUNS:
            digit = held["digit"].to_numpy()
            cut = int(np.searchsorted(digit[:LISTED_RUNS], digit[LISTED_RUNS - 1]))  # whole digits, if that leaves any
            unfinished = None if cut else digit[0]
            cut = cut or LISTED_RUNS
            yield listed(held.slice(0, cut), unfinished)
            held, before = held.slice(cut), unfinished
    if held is not None and held.num_rows:
        yield listed(held, None)


_KEPT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes of its repeated windows."""
    for batch in batches:
        for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2)):
            removed = spaces = 0
            if spans.is_valid and len(spans.values):
                begin, count = (spans.values.field(k).to_numpy() for k in (0, 1))
                change = np.zeros(len(text) + 1, np.int32)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + count + WINDOW - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed, spaces = int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                n = len(text)
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
            else:
                n = len(text)
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((doc_id, n, removed, spaces, text), _KEPT.types)], schema=_KEPT)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text without the bytes of windows that also start earlier.

    Earlier means in a text with a smaller id, or before in the same text.
    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    stretches) and ``kept`` (the remaining UTF-8 bytes; a cut may fall inside a
    character). A null text counts as empty, and texts shorter than a window
    stay whole. Rows that repeat an id count as one place, so copies under one
    id don't remove each other; rows without an id stay whole and remove
    nothing. Other columns are ignored, and an empty table gives an empty result.
    """
    run_schema = "settled boolean, digit long, content long, id long, start long, count long"
    span_schema = "edge boolean, digit long, id long, start long, count long"
    texts = docs.select(F.col(id_col).cast("long").alias("id"), null_safe(text_col).alias("text"))
    by_id = texts.repartition("id")

    def compared(rows: DataFrame, edges: bool) -> DataFrame:
        return (rows.repartition("digit").sortWithinPartitions("digit", "content", "id", "start")
                .mapInArrow(_compared(edges), span_schema))

    def listed(spans: DataFrame, *fields: str) -> DataFrame:
        return spans.groupBy("id").agg(F.collect_list(F.struct(*fields)).alias("spans"))

    found = stored(compared(texts.where("id is not null").mapInArrow(_run_rows, run_schema), edges=True))
    edges = (by_id.join(listed(found.where("edge"), "digit", "start", "count"), "id").select("id", "text", "spans")
             .mapInArrow(_edge_bytes, "digit long, id long, start long, bytes binary"))
    windows = edges.repartition("digit").sortWithinPartitions("digit").mapInArrow(_edge_windows, run_schema)
    repeats = listed(found.where("not edge").union(compared(windows, edges=False)), "start", "count")
    return (by_id.join(repeats, "id", "left").select("id", "text", "spans")
            .mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with what is left of it once repeated passages are gone."""
    left = without_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
