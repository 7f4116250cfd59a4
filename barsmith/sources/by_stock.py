"""Tables kept in folders by stock, so that a job on a few stocks reads and rewrites few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions import ntz_literal
from barsmith.operators.bars import upsert_bars
from barsmith.schemas import MARKET_BARS
from barsmith.sources.store import PartitionedTable, TableStore

FOLDERS = 32


def folder_of(stock: str = "stock") -> Column:
    return F.pmod(F.xxhash64(stock), F.lit(FOLDERS)).cast("int")


class StockTable:
    """A published table with a ``stock`` column; an update replaces the rows of some stocks and leaves all others."""

    def __init__(self, store: TableStore, name: str, schema: T.StructType):
        self.store, self.name, self.schema = store, name, schema
        self.parts = PartitionedTable(store, name, "_folder")

    def exists(self) -> bool:
        return bool(self.parts.paths())

    def read(self, stocks: DataFrame | None = None) -> DataFrame:
        """All rows, or those of the given stocks, whose folders alone are read."""
        only = None if stocks is None else self._folders(stocks)
        rows = self.parts.read(self.schema, only=only)
        if rows is None:
            return self.store.spark.createDataFrame([], self.schema)
        return rows if stocks is None else rows.join(stocks, "stock", "left_semi")

    def replace(self, rows: DataFrame, stocks: DataFrame | None = None) -> None:
        """Put ``rows`` in the place of the rows of ``stocks``, or of the whole table."""
        emptied = {int(path.rpartition("=")[2]) for path in self.parts.paths()}
        if stocks is not None:
            emptied &= set(self._folders(stocks))
            others = self.parts.read(self.schema, only=emptied) if emptied else None
            if others is not None:
                rows = others.join(stocks, "stock", "left_anti").unionByName(rows.select(*self.schema.names))
        # Large folders are split over several files, small ones written whole.
        placed = rows.select(*self.schema.names, folder_of().alias("_folder")).hint("rebalance", "_folder")
        self.parts.write(placed, self.store.next_version(self.name), emptied)

    def _folders(self, stocks: DataFrame) -> list[int]:
        return [r[0] for r in stocks.select(folder_of()).distinct().collect()]


class CurrentBars(StockTable):
    """The current bars of all loads applied so far."""

    def __init__(self, store: TableStore, name: str):
        super().__init__(store, name, MARKET_BARS)

    def upsert(self, rows: DataFrame) -> None:
        """Apply the bars of some loads; only folders of their stocks are rewritten."""
        stocks = rows.where("stock is not null").select("stock").distinct()
        self.replace(upsert_bars(self.read(stocks), rows), stocks)

    def advance(self, raw: DataFrame) -> None:
        """Apply the loads of ``raw`` that are not in yet, late ones included.

        To find them, only the two load columns are read; the scan of their
        bars starts at the first new load's instant.
        """
        loads = raw.select("load_id", "loaded_at").distinct()
        applied = self.store.read(f"{self.name}_loads")
        if applied is None:
            self.replace(upsert_bars(None, raw))
        else:
            new = loads.join(applied, ["load_id", "loaded_at"], "left_anti")
            first = new.agg(F.min("loaded_at")).first()[0]
            if first is None:
                return
            self.upsert(raw.where(F.col("loaded_at") >= ntz_literal(first)).join(new, ["load_id", "loaded_at"], "left_semi"))
        # Written last: a stop before it makes the next run apply the same loads again, which changes nothing.
        self.store.write(loads, f"{self.name}_loads")
