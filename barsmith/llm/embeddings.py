"""Near-duplicate embeddings by an inverted multi-index.

Each half of a unit vector is assigned to the nearest entry of its own
codebook, and the pair of entries is the vector's cell in a product grid. A
vector meets all others of its cell and visits further cells in the order of
their distance to it, as many as it takes to find the wanted share of vectors
at the threshold similarity. What meets is compared exactly. Cells are
compared block against block, so a cell that holds a third of all vectors
becomes many tasks of the same size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.components import connected_components
from barsmith.llm.store import read_table, stored

SIMILARITY = 0.93
RECALL = 0.99
SAMPLE_VECTORS = 10_000  # the codebooks are fitted on at most so many vectors, by a hash of the id
CELL_VECTORS = 500
MOST_ENTRIES = 256
BLOCK_VECTORS = 1024


class Grid(NamedTuple):
    """Codebooks of the two halves, and how many cells a vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int


def _nearest(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``x`` to the entries, without the part that is the same for all entries."""
    return (book * book).sum(axis=1) - 2 * x @ book.T


def _codebook(x: np.ndarray, entries: int, seed: int, rounds: int = 15) -> np.ndarray:
    random = np.random.default_rng(seed)
    book = x[random.choice(len(x), entries, replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(x, book).argmin(axis=1)
        counts = np.bincount(own, minlength=entries)
        sums = np.zeros_like(book)
        np.add.at(sums, own, x)
        book[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return book


def visited_cells(x: np.ndarray, grid: Grid, visits: int) -> np.ndarray:
    """For each row of ``x`` its ``visits`` nearest cells, nearest first.

    With the entries of both halves sorted by distance, the pair (i, j) has at
    least (i + 1)(j + 1) - 1 pairs before it, so only pairs within that bound
    need to be looked at.
    """
    half = grid.first.shape[1]
    distances = _nearest(x[:, :half], grid.first), _nearest(x[:, half:], grid.second)
    orders = [d.argsort(axis=1, kind="stable") for d in distances]
    sorted_distances = [np.take_along_axis(d, o, axis=1) for d, o in zip(distances, orders)]
    pairs = np.array([(i, j) for i in range(len(grid.first)) for j in range(len(grid.second)) if (i + 1) * (j + 1) <= visits])
    cost = sorted_distances[0][:, pairs[:, 0]] + sorted_distances[1][:, pairs[:, 1]]
    chosen = pairs[cost.argsort(axis=1, kind="stable")[:, :visits]]
    return np.take_along_axis(orders[0], chosen[..., 0], 1) * len(grid.second) + np.take_along_axis(orders[1], chosen[..., 1], 1)


def fit(sample: np.ndarray, count: int, similarity: float = SIMILARITY, recall: float = RECALL) -> Grid:
    """A grid of about ``count / CELL_VECTORS`` cells for vectors like the ``sample``.

    The number of visits is measured on partners made for the sample's
    vectors at exactly the threshold similarity in random directions; real
    partners are at least as similar.
    """
    entries = int(min(MOST_ENTRIES, max(1, np.sqrt(count / CELL_VECTORS)), len(sample)))
    half = sample.shape[1] // 2
    grid = Grid(_codebook(sample[:, :half], entries, 1), _codebook(sample[:, half:], entries, 2), 1)
    x = sample[:1000]
    away = np.random.default_rng(3).normal(size=x.shape)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    partner = similarity * x + np.sqrt(1 - similarity**2) * away
    cells = visited_cells(x, grid, entries**2)
    rank = (cells == visited_cells(partner, grid, 1)).argmax(axis=1)
    return grid._replace(visits=int(np.quantile(rank, recall, method="higher")) + 1)


def _vectors(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _unit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Unit vectors as bytes; null where a vector can't be compared."""
    def one(value):
        if value is None:
            return None
        x = np.array([np.nan if v is None else v for v in value], np.float64)
        largest = np.abs(x).max(initial=0.0)
        if not len(x) or not np.isfinite(x).all() or not largest:
            return None
        x = x / largest
        return (x / np.linalg.norm(x)).tobytes()

    for batch in batches:
        yield batch.map(one, na_action=None)


def _placed(grids: dict[int, Grid]):
    """Each vector in its own cell (home) and in the visited cells numbered above it, so that two vectors meet once."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, part in batch.groupby("dims"):
                grid = grids.get(dims)
                if grid is None:
                    yield part.assign(cell=0, home=True)
                    continue
                for start in range(0, len(part), 2000):
                    some = part.iloc[start:start + 2000]
                    cells = visited_cells(_vectors(some["vector"]), grid, grid.visits)
                    row, column = np.nonzero((cells > cells[:, :1]) | (np.arange(cells.shape[1]) == 0))
                    yield some.iloc[row].assign(cell=cells[row, column], home=column == 0)

    return place


def _linked(similarity: float):
    """Links between two blocks, or inside one: for each vector their number and the smallest vector it reaches through them."""
    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        inside = pdf["low"].iat[0] == pdf["high"].iat[0]
        left = pdf[pdf["block"] == pdf["low"]]
        right = left if inside else pdf[pdf["block"] == pdf["high"]]
        near = _vectors(left["vector"]) @ _vectors(right["vector"]).T >= similarity if len(left) and len(right) else np.zeros((len(left), len(right)), bool)
        if inside:
            np.fill_diagonal(near, False)
        a, b = left["row"].to_numpy(), right["row"].to_numpy()
        reach_a, reach_b = a.copy(), b.copy()
        i, j = np.nonzero(near)
        while len(i):
            before = reach_a.sum(dtype=np.float64) + reach_b.sum(dtype=np.float64)
            np.minimum.at(reach_a, i, reach_b[j])
            np.minimum.at(reach_b, j, reach_a[i])
            if inside:
                reach_a = reach_b = np.minimum(reach_a, reach_b)
            if reach_a.sum(dtype=np.float64) + reach_b.sum(dtype=np.float64) == before:
                break
        out = [pd.DataFrame({"row": a, "links": near.sum(axis=1), "reached": reach_a})]
        if not inside:
            out.append(pd.DataFrame({"row": b, "links": near.sum(axis=0), "reached": reach_b}))
        found = pd.concat(out)
        return found[found["links"] > 0]

    return compare


def near_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    similarity: float = SIMILARITY) -> DataFrame:
    """For every row its links to vectors of the same label with at least the given cosine.

    Returns ``id_col``, ``n_links``, ``component_id`` (the smallest id reachable
    by links, itself included) and ``kept`` (that it is the row's own id). No
    pair below ``similarity`` is linked, and at least ``RECALL`` of those at it
    are found. Vectors that are null, empty or zero, or hold null or
    non-finite numbers, and rows without a label link with nothing, nor do
    vectors of different length. Rows that repeat an id count as one vector,
    the smallest of them; rows without an id are kept and link with nothing.
    Other columns are ignored, and an empty table gives an empty result.
    """
    ids = vectors.select(F.col(id_col).cast("long").alias("row"))
    unit = F.pandas_udf(_unit, "binary")
    usable = stored(vectors.select(F.col(id_col).cast("long").alias("row"), F.col(label_col).alias("label"),
                                   unit(F.col(vector_col).cast("array<double>")).alias("vector"))
                    .where("row is not null and label is not null and vector is not null")
                    .groupBy("row").agg(F.min(F.struct("label", "vector")).alias("v"))
                    .select("row", "v.label", "v.vector", (F.octet_length("v.vector") / 8).cast("int").alias("dims")))
    sizes = usable.groupBy("dims").agg(F.count("*").alias("n"), F.approx_count_distinct("label").alias("labels")).orderBy(F.desc("n")).limit(8).collect()
    grids = {}
    for r in sizes:
        if r.dims > 1:
            sample = usable.where(F.col("dims") == r.dims).orderBy(F.xxhash64("row"), "row").limit(SAMPLE_VECTORS).select("vector").toPandas()
            grids[r.dims] = fit(_vectors(sample["vector"]), r.n // r.labels, similarity)
    cell = ["label", "dims", "cell"]
    placed = stored(usable.mapInPandas(_placed(grids), T.StructType([*usable.schema, T.StructField("cell", T.LongType()), T.StructField("home", T.BooleanType())])))
    counts = placed.groupBy(*cell).agg(F.ceil(F.count_if("home") / BLOCK_VECTORS).alias("homes"), F.ceil(F.count_if(~F.col("home")) / BLOCK_VECTORS).alias("guests"))
    spot = F.xxhash64("row")
    blocks = (placed.join(counts.where("homes > 0"), cell)
              .withColumn("block", F.when(F.col("home"), F.pmod(spot, F.col("homes"))).otherwise(F.col("homes") + F.pmod(spot, F.greatest("guests", F.lit(1)))))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("home"), F.col("homes") + F.col("guests") - 1).otherwise(F.col("homes") - 1))))
              .select(*cell, "row", "vector", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    found = stored(blocks.groupBy(*cell, "low", "high").applyInPandas(_linked(similarity), "row long, links long, reached long"))
    components = connected_components(found.select(F.col("row").alias("a"), F.col("reached").alias("b"))).toDF("row", "component")
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    component = F.coalesce("component", "row")
    return (ids.join(links, "row", "left").join(components, "row", "left")
            .select(F.col("row").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("row") == component, F.lit(True)).alias("kept")))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored embedding with its near duplicates of the same label."""
    return near_embeddings(read_table(spark, tables_dir, "embeddings"))
