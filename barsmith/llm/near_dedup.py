"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its five-word shingles. Its signature holds, for
each of many hash functions, 16 bits of the smallest shingle hash, so two
signatures differ in about the share of places in which their sets differ.
The index uses some of these symbols in chunks of 5, 6 chunks for documents
that are alike to 85 %, more for a lower similarity. Two signatures that
differ in fewer than two symbols a chunk on average differ in at most one
symbol of some chunk, by the pigeonhole principle. Every chunk is therefore
filed once for each symbol left out, and all pairs within that distance meet
under one key at least.

Documents that meet are linked when their full sets overlap enough. For a few
rounds each document is compared with one other only, which joins large groups
without listing their pairs. Then every pair that met and is still in different
groups is compared, unless its whole signature or the sizes of its sets rule a
link out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.store import null_safe, read_table, stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
SYMBOLS = 120
CHUNK_SYMBOLS = 5
UNMET = 2.5e-5  # the chance at most that a pair just similar enough meets under no key
UNLIKE = 1e-5  # and that its signatures have too few equal symbols
BLOCK_DOCS = 1000
BLOCK_SHINGLES = 2_000_000
STAR_ROUNDS = 3

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) | np.uint64(1)
_MIX = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS + 2, dtype=np.uint64) | np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """The sorted hashes of a text's different shingles; a shorter text is one shingle, one without words none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k:k + len(out)]) * _MIX[k]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value under each hash function."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 2048):
        np.minimum(least, (hashes[start:start + 2048, None] * _FACTORS).min(axis=0), out=least)
    return (((least ^ (least >> np.uint64(31))) * _MIX[-1]) >> np.uint64(48)).astype(np.uint16)


def index_chunks(percent: int) -> int:
    """How many chunks the index needs for pairs of this similarity."""
    same = percent / 100
    apart = 1 - same**CHUNK_SYMBOLS - CHUNK_SYMBOLS * (1 - same) * same**(CHUNK_SYMBOLS - 1)
    for chunks in range(1, SYMBOLS // CHUNK_SYMBOLS + 1):
        if apart**chunks <= UNMET:
            return chunks
    raise ValueError(f"signatures of {SYMBOLS} symbols are too short to find pairs of {percent} % similarity")


def equal_symbols(percent: int) -> int:
    """The number of equal symbols that hardly any pair of this similarity stays below."""
    same, below = percent / 100, 0.0
    for equal in range(SYMBOLS):
        below += comb(SYMBOLS, equal) * same**equal * (1 - same)**(SYMBOLS - equal)
        if below > UNLIKE:
            return equal
    return SYMBOLS


def index_keys(signatures: np.ndarray, chunks: int) -> np.ndarray:
    """For each signature the keys of its chunks with one symbol left out."""
    part = signatures[:, :chunks * CHUNK_SYMBOLS].reshape(len(signatures), chunks, CHUNK_SYMBOLS).astype(np.uint64)
    keys = []
    for chunk in range(chunks):
        for out in range(CHUNK_SYMBOLS):
            key = np.full(len(signatures), chunk * CHUNK_SYMBOLS + out + 1, np.uint64) * _MIX[-2]
            for k in range(CHUNK_SYMBOLS):
                if k != out:
                    key = (key ^ part[:, chunk, k]) * _MIX[k]
                    key ^= key >> np.uint64(29)
            keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


_SIGNED = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())])
_SETS = pa.schema([("id", pa.int64()), ("hashes", pa.binary())])


def _per_text(schema: pa.Schema, describe):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
            for start in range(0, len(ids), 500):
                rows = [(i, *describe(t)) for i, t in zip(ids[start:start + 500], texts[start:start + 500])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return run


def _signed(text: bytes) -> tuple:
    hashes = shingles(text)
    if not len(hashes):
        return 0, None, None
    return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), signature(hashes).tobytes()


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(len(column), SYMBOLS)


def _keyed(chunks: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"id": batch["id"], "keys": list(index_keys(_signatures(batch["signature"]), chunks))})

    return run


def _similar(percent: int):
    """The pairs whose full sets have an intersection of at least ``percent`` of their union."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for one, other in zip(batch["hashes_a"], batch["hashes_b"]):
                a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.loc[near, ["a", "b"]]

    return run


def _first_slot(same: np.ndarray, chunks: int) -> np.ndarray:
    """For pairs given by their equal symbols, the first index key that both have, so that a pair is listed under one key only."""
    part = same[:, :chunks * CHUNK_SYMBOLS].reshape(len(same), chunks, CHUNK_SYMBOLS)
    others = part.sum(axis=2, keepdims=True) - part == CHUNK_SYMBOLS - 1
    return others.reshape(len(same), chunks * CHUNK_SYMBOLS).argmax(axis=1)


def _coded(sets: pd.Series, others: pd.Series) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, int]:
    """Shingles numbered without gaps: those of each set, those of the other sets in one row, where each starts, and how many differ."""
    parts = [np.frombuffer(hashes, np.uint64) for column in (sets, others) for hashes in column]
    different, codes = np.unique(np.concatenate(parts), return_inverse=True)
    ends = np.cumsum([len(part) for part in parts])
    own = np.split(codes, ends[:-1])[:len(sets)]
    first = ends[len(sets) - 1]
    return own, codes[first:], np.concatenate([[0], ends[len(sets):-1] - first]), len(different)


def _joining(percent: int):
    """Links between two blocks, or inside one, that join groups; no more than there are documents.

    Pairs are compared by their full sets unless signatures or sizes rule a
    link out. Groups joined on the way count as one from then on.
    """
    chunks, least_equal = index_chunks(percent), equal_symbols(percent)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        inside = pdf["low"].iat[0] == pdf["high"].iat[0]
        left = pdf[pdf["block"] == pdf["low"]]
        right = left if inside else pdf[pdf["block"] == pdf["high"]]
        out, slot = [], pdf["slot"].iat[0]
        if len(left) and len(right):
            ours, size, ids = _signatures(right["signature"]), right["n_shingles"].to_numpy(), right["id"].to_numpy()
            groups, rights = left["component"].to_numpy().copy(), right["component"].to_numpy().copy()
            own, codes, starts, different = _coded(left["hashes"], right["hashes"])
            for k, (i, mine, n) in enumerate(zip(left["id"], _signatures(left["signature"]), left["n_shingles"])):
                maybe = np.flatnonzero((rights != groups[k]) & (100 * np.minimum(size, n) >= percent * np.maximum(size, n)) & ((ids > i) | (not inside)))
                same = ours[maybe] == mine
                same &= (same.sum(axis=1) >= least_equal)[:, None]
                maybe = maybe[same.any(axis=1) & (_first_slot(same, chunks) == slot)]
                if len(maybe):
                    held = np.zeros(different, np.int64)
                    held[own[k]] = 1
                    common = np.add.reduceat(held[codes], starts)[maybe]
                    for j in maybe[100 * common >= percent * (n + size[maybe] - common)]:
                        if rights[j] != groups[k]:
                            out.append((i, ids[j]))
                            joined = rights[j]
                            groups[groups == joined] = rights[rights == joined] = groups[k]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """For every row of ``docs`` the group of near duplicates it belongs to.

    Two documents are linked when their sets of shingles have at least
    ``similar_percent`` of their union in common.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id
    reachable by links, itself included) and ``kept`` (that it is the row's own
    id). A-Z count as a-z, words end at ASCII blanks, and a text with fewer
    than five words is one shingle. Null and empty texts, and rows without an
    id, link with nothing and are kept. Rows that repeat an id belong to all
    groups of that id together. Other columns are ignored, and an empty table
    gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), null_safe(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_per_text(_SIGNED, _signed), "id long, n_shingles long, digest binary, signature binary"))
    members = signed.where("digest is not null and id is not null").select("id", "digest")
    # Equal sets are one class, and its smallest id stands for it from here on.
    classes = stored(signed.where("digest is not null and id is not null").groupBy("digest")
                     .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))
    keyed = stored(classes.select("id", "signature").mapInPandas(_keyed(index_chunks(similar_percent)), "id long, keys array<long>").select("id", F.posexplode("keys").alias("slot", "key")))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(keyed.join(shared, "key"))
    sets = stored(texts.join(met.select("id").distinct(), "id").mapInArrow(_per_text(_SETS, lambda t: (shingles(t).tobytes(),)), "id long, hashes binary"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = sets.toDF("a", "hashes_a"), sets.toDF("b", "hashes_b")
        return stored(pairs.join(a, "a").join(b, "b").select("a", "b", "hashes_a", "hashes_b").mapInPandas(_similar(similar_percent), "a long, b long"))

    grouped, links = met.withColumn("component", F.col("id")), []
    for turn in range(STAR_ROUNDS):
        # Every key names one of its documents, another one in each round; a document is compared with the one most of its keys name.
        named = grouped.groupBy("key").agg(F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(turn))).alias("leader"))
        best = (grouped.join(named, "key").where("component != leader.component").groupBy("id", F.col("leader.id").alias("leader")).count()
                .groupBy("id").agg(F.max(F.struct("count", (-F.col("leader")).alias("order"), "leader")).alias("best")))
        links.append(confirmed(best.select(F.col("best.leader").alias("a"), F.col("id").alias("b"))))
        groups = stored(connected_components(reduce(DataFrame.union, links)))
        grouped = met.join(groups, F.col("id") == F.col("node"), "left").select(*met.columns, F.coalesce("component_id", "id").alias("component"))
    open_keys = grouped.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    told = grouped.join(open_keys, "key", "left_semi").join(classes.select("id", "n_shingles", "signature"), "id")
    sizes = told.groupBy("key").agg(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("size"))
    last_block = F.ceil("size") - 1
    blocks = (told.join(sizes, "key")
              .withColumn("block", F.pmod(F.xxhash64("id"), last_block + 1))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
              .select("slot", "key", "id", "n_shingles", "signature", "component", "block",
                      F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
              .join(sets, "id"))
    rest = stored(blocks.groupBy("key", "low", "high").applyInPandas(_joining(similar_percent), "a long, b long"))
    links = reduce(DataFrame.union, [*links, rest])
    # Rows that repeat an id with another text tie their classes together.
    class_of = members.join(classes.select("digest", F.col("id").alias("class")), "digest").select("id", "class").where("id != class")
    components = connected_components(links.union(class_of.toDF("a", "b")))
    component = F.coalesce("component_id", "id")
    return (signed.select("id", "n_shingles").join(components, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with its group of near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), similar_percent=SIMILAR_PERCENT)
