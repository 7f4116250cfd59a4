"""Packing tokenized documents into sequences of fixed length.

Documents become pieces of at most one sequence, and only longer documents
are cut. Pieces are dealt into groups of bounded size, packed group by group:
best fit in falling order of length gives a start, and a local search then
moves pieces between underfull sequences, or exchanges one for one or two for
one, always raising the sum of squared fills, so that sparse sequences drain
into full ones until they are empty. The sparsest hundredth of a group's
sequences is packed again together with that of the other groups.
"""

from __future__ import annotations

import bisect
import heapq
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.store import null_safe, read_table, stored

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 20_000
CACHED_WORDS = 500_000
TOKENIZER_FILE = "word_bpe_49k.json"
_ID_BYTES = 4
# These characters have no marks to compose, and nor have their small forms.
_LATIN = re.compile("[\0-\u017f]*")
_LETTERS, _DIGITS = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u017f", "0-9\xb2\xb3\xb9\xbc-\xbe"
# Where the vocabulary cuts words: English endings, letters, single digits, signs.
_RUNS = re.compile(f"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_DIGITS}]|[^\t-\r \x85\xa0{_LETTERS}{_DIGITS}]+")
_PIECES = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


class Learned(dict):
    """What ``find`` gives for each key, found once; a full table starts anew."""

    def __init__(self, find: Callable[..., bytes]):
        super().__init__()
        self._find = find

    def __missing__(self, key: bytes | str) -> bytes:
        found = self._find(key)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[key] = found
        return found


class WordTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    The vocabulary drops blanks and never joins letters across them, so the
    ids of a text are those of its words (cut at ASCII blanks) in turn. Nor
    does it join letters with digits or signs, so words of Latin letters that
    differ in case or punctuation share the ids of their runs.
    """

    def __init__(self, path: str):
        # Spark runs a task per core already; the tokenizer's own threads would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model, self._cut = self._tokenizer.model, self._tokenizer.pre_tokenizer
        self.words, self.runs = Learned(self._word), Learned(self._run)

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        for text in texts:
            yield b"".join(map(self.words.__getitem__, text.split()))

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        # Special tokens are written between bars and keep their case.
        if "|" not in text and (text.isascii() or _LATIN.fullmatch(text)):
            return b"".join(map(self.runs.__getitem__, _RUNS.findall(text.lower())))
        return _id_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _run(self, run: str) -> bytes:
        # The model reads bytes as printable characters; ASCII letters stand for themselves.
        parts = [run] if run.isascii() and run.isalpha() else [part for part, _ in self._cut.pre_tokenize_str(run)]
        return _id_bytes([token.id for part in parts for token in self._model.tokenize(part)])


def _id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _tokenized(path: str, length: int):
    end = np.array([END_ID], "<u4").tobytes()
    step = length * _ID_BYTES

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(path)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.ids(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((doc_id, piece, at // _ID_BYTES, len(part) // _ID_BYTES, zlib.crc32(part)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)

    return pieces


class Partners:
    """The bins that may take more: for each length the most room that one of them has beside a piece of that length.

    Length 0 stands for giving nothing back. ``room`` is -1 where no bin has such a piece.
    """

    def __init__(self, capacity: int):
        self.room = np.full(capacity + 1, -1)
        self._bins: dict[int, tuple[int, set[int]]] = {}
        self._roomiest: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(self, number: int, room: int, lengths: np.ndarray) -> None:
        """Adds a bin or replaces it; a full one is left out."""
        self.drop(number)
        if room:
            self._bins[number] = room, {0, *lengths.tolist()}
            for size in self._bins[number][1]:
                heapq.heappush(self._roomiest[size], (-room, number))
                self.room[size] = max(self.room[size], room)

    def drop(self, number: int) -> None:
        room, lengths = self._bins.pop(number, (0, set()))
        for size in lengths:
            if self.room[size] == room:
                first = self._first(size)
                self.room[size] = -first[0] if first else -1

    def having(self, size: int) -> int:
        """The bin with the most room among those with a piece of this length."""
        return self._first(size)[1]

    def _first(self, size: int) -> tuple[int, int] | None:
        """The roomiest entry that still holds; outdated ones before it go."""
        heap = self._roomiest[size]
        while heap:
            room, lengths = self._bins.get(heap[0][1], (0, set()))
            if room == -heap[0][0] and size in lengths:
                return heap[0]
            heapq.heappop(heap)
        return None


class Bins:
    """Sequences under packing: the pieces of each bin, and the underfull bins in order of free space."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.members: list[list[int]] = []
        self.fill: list[int] = []

    def best_fit(self) -> None:
        """Longest pieces first, each into the fullest bin that still takes it."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms: list[int] = []
        for item in np.argsort(-self.lengths, kind="stable").tolist():
            size = int(self.lengths[item])
            at = bisect.bisect_left(rooms, size)
            if at == len(rooms):
                bin_id, room = len(self.members), self.capacity
                self.members.append([])
                self.fill.append(0)
            else:
                room = rooms[at]
                bin_id = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            self.members[bin_id].append(item)
            self.fill[bin_id] += size
            if left := room - size:
                if not by_room[left]:
                    bisect.insort(rooms, left)
                by_room[left].append(bin_id)

    def _exchange(self, source: int, partners: Partners) -> int | None:
        """Makes the exchange that takes most from a bin into a fuller one, and says which one; None if there is none.

        One or two pieces go, and none or one comes back. Only lengths count,
        so the sums of one or two own lengths are compared with what each
        length that a partner could give back would make room for.
        """
        mine = self.lengths[self.members[source]]
        own, times = np.unique(mine, return_counts=True)
        twos = own[:, None] + own
        sums = np.unique(np.r_[own, twos[np.triu_indices(len(own), 1)], 2 * own[times > 1]])
        back = np.flatnonzero(partners.room >= 0)
        at = np.searchsorted(sums, back + partners.room[back], "right") - 1
        gain = np.where(at >= 0, sums[at], 0) - back
        if not len(gain) or gain.max() <= 0:
            return None
        best = int(gain.argmax())
        size, given = int(sums[at[best]]), int(back[best])
        target = partners.having(given)
        first = size if size in own else next(int(a) for a in own if size - a in own and (2 * a != size or times[own == a] > 1))
        self._give(source, target, first)
        if first < size:
            self._give(source, target, size - first)
        if given:
            self._give(target, source, given)
        return target

    def _give(self, source: int, target: int, size: int) -> None:
        item = next(i for i in self.members[source] if self.lengths[i] == size)
        self.members[source].remove(item)
        self.members[target].append(item)
        self.fill[source] -= size
        self.fill[target] += size

    def drain(self) -> None:
        """Empties sparse bins into fuller ones until no exchange raises the sum of squared fills, or no bin can be spared."""
        fewest = -(-int(self.lengths.sum()) // self.capacity)
        moved = True
        while moved and sum(f > 0 for f in self.fill) > fewest:
            moved = False
            underfull = sorted((b for b, f in enumerate(self.fill) if 0 < f < self.capacity), key=lambda b: self.fill[b])
            partners = Partners(self.capacity)
            for b in underfull:
                partners.put(b, self.capacity - self.fill[b], self.lengths[self.members[b]])
            for source in underfull:
                partners.drop(source)
                while self.fill[source] and (target := self._exchange(source, partners)) is not None:
                    partners.put(target, self.capacity - self.fill[target], self.lengths[self.members[target]])
                    moved = True


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its bin and its place there, and the fill of each bin."""
    bins = Bins(lengths, capacity)
    bins.best_fit()
    bins.drain()
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for b, items in enumerate(bins.members):
        if items:
            ends = np.cumsum(lengths[items])
            number[items], offset[items] = b, ends - lengths[items]
    return number, offset, np.array(bins.fill, np.int64)


def _packed(capacity: int, last: bool):
    def group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "id", "piece", "row"], ignore_index=True)
        number, offset, fill = pack(pdf["length"].to_numpy(), capacity)
        first_row = pd.Series(pdf["row"]).groupby(number).transform("min")
        sparsest = np.argsort(fill, kind="stable")[:len(fill) // 100 + 1]
        keep = np.full(len(pdf), last) | ~np.isin(number, sparsest)
        return pdf.drop(columns="group").assign(sequence_id=np.where(keep, first_row, -1), offset=offset)

    return group


def packed(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. A
    null, empty or blank text is its end token alone. Repeated rows are packed
    one by one, a null id stays null, other columns are ignored, and an empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), null_safe(text_col).alias("text"))
    schema = "id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(texts.mapInArrow(_tokenized(tokenizer_path, length), schema)
                    .withColumn("row", F.monotonically_increasing_id()))
    full = pieces.where(F.col("length") == length).select("*", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    packed_schema = schema + ", row long, sequence_id long, offset long"
    done, rest = [full], pieces.where(F.col("length") < length)
    while True:
        groups = -(-rest.count() // GROUP_PIECES)
        numbered = rest.withColumn("group", F.pmod(F.xxhash64("row", F.lit(len(done))), F.lit(max(groups, 1))))
        out = numbered.groupBy("group").applyInPandas(_packed(length, last=groups <= 1), packed_schema)
        if groups <= 1:
            done.append(out)
            break
        out = stored(out)
        done.append(out.where("sequence_id >= 0"))
        rest = out.where("sequence_id < 0").drop("sequence_id", "offset")
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents as pieces of sequences of 4096 tokens."""
    return packed(read_table(spark, tables_dir, "documents"), default_tokenizer())
