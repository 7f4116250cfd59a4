"""Exact deduplication of texts by Grace hash partitioning.

Texts are equal when they are identical after every ASCII blank is deleted.
Copies inside one input partition are found first, so that only one text for
each partition and group travels, however many copies a group has. The
remaining texts are dealt out by hash, and each task compares complete
contents in a hash table of bounded size: texts that find no place in it go
to spill files by a digit of another hash, and each file is treated the same
way, with the next digit, until it fits.
"""

from __future__ import annotations

import hashlib
import marshal
import os
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.store import null_safe, read_table, stored

BLANKS = b" \t\n\v\f\r"
TABLE_BYTES = 64 << 20
FAN_OUT = 16
BATCH_BYTES = 8 << 20
ROWS_BITS = 36


def grouped(records: Iterable[tuple[bytes, tuple]], table_bytes: int = TABLE_BYTES,
            level: int = 0) -> Iterator[tuple[bytes, tuple, tuple]]:
    """Each record (content, reference) with the reference of the first record of equal content.

    The table is Python's own ``dict``: open addressing, with the complete
    bytes compared wherever hashes agree. It takes new contents up to
    ``table_bytes`` (and always at least one); the rest is spilled and grouped
    file by file, so memory stays bounded and every level finishes something.
    """
    table: dict[bytes, tuple] = {}
    held = 0
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        spills: dict[int, object] = {}
        for content, ref in records:
            first = table.get(content)
            if first is None and (not table or held + len(content) <= table_bytes):
                first = table[content] = ref
                held += len(content) + 100
            if first is not None:
                yield content, ref, first
                continue
            digit = xxhash.xxh64_intdigest(content, seed=level) % FAN_OUT
            if digit not in spills:
                spills[digit] = open(os.path.join(folder, str(digit)), "wb")
            marshal.dump((content, ref), spills[digit])
        table.clear()
        for file in spills.values():
            file.close()
        for file in spills.values():
            yield from grouped(_spilled(file.name), table_bytes, level + 1)


def _spilled(path: str) -> Iterator[tuple[bytes, tuple]]:
    with open(path, "rb") as file:
        while True:
            try:
                yield marshal.load(file)
            except EOFError:
                return


def _batches(rows: Iterable[tuple], schema: pa.Schema, weight=lambda row: 64) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += weight(row)
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


_LOCAL = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("n_chars", pa.int64()), ("local", pa.int64()),
                    ("hash", pa.int64()), ("content", pa.binary())])
_FIRST = pa.schema([("local", pa.int64()), ("root", pa.int64()), ("text_sha256", pa.string())])


def _signed_hash(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) - (1 << 63)


def _within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the rows of a partition and names for each the first row with equal content; only that one keeps it."""
    start = TaskContext.get().partitionId() << ROWS_BITS

    def records():
        row = start
        for batch in batches:
            lengths = pc.utf8_length(batch.column(1)).to_pylist()
            for i, text, n in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), lengths):
                yield text.translate(None, BLANKS), (row, i, n)
                row += 1

    def rows():
        for content, ref, first in grouped(records()):
            own = ref[0] == first[0]
            yield (*ref, first[0], _signed_hash(content) if own else None, content if own else None)

    yield from _batches(rows(), _LOCAL, lambda row: 64 + len(row[-1] or b""))


def _across_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = ((content, (row,)) for batch in batches
               for row, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    rows = ((ref[0], first[0], hashlib.sha256(content).hexdigest()) for content, ref, first in grouped(records))
    yield from _batches(rows, _FIRST, lambda row: 160)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs`` its group of equal texts and the row of the group that stays.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without blanks). Of equal texts the longest
    original stays, then the smallest id (null last). A null text counts as
    empty, and empty and blank texts form one group. Rows that repeat an id
    count one by one, and exactly one row of a group is kept. Other columns
    are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), null_safe(text_col).alias("text"))
    local = stored(rows.mapInArrow(_within_partition, "row long, id long, n_chars long, local long, hash long, content binary"))
    firsts = (local.where("content is not null").repartition("hash").select("row", "content")
              .mapInArrow(_across_partitions, "local long, root long, text_sha256 string"))
    firsts = stored(firsts)
    members = local.select("row", "id", "n_chars", "local")
    best = F.max(F.struct("n_chars", (-F.col("id")).alias("order"), (-F.col("row")).alias("last"), "id", "row"))
    per_local = members.groupBy("local").agg(F.count("*").alias("n"), best.alias("best"))
    groups = (per_local.join(firsts, "local").groupBy("root")
              .agg(F.sum("n").alias("group_size"), F.max("best").alias("best")))
    chosen = (firsts.join(groups, "root")
              .select("local", "group_size", "text_sha256", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row")))
    return members.join(chosen, "local").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with its group of equal texts and the document that stays for it."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
