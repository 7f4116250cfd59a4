"""A stored type-2 history that grows with its runs instead of being rewritten by them.

A run writes one version: the bar versions it closed, and all that are open
after it. Closed ones never change again, so the whole history is the closed
part of every version plus the open part of the newest. Both parts become
visible together, and a stopped run leaves the history as it was.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.history import HISTORY_COLUMNS, IS_OPEN, initial_history, merge_open
from barsmith.schemas import BAR_SNAPSHOTS
from barsmith.sources.store import TableStore, run_number


class BarHistory:
    """The history ``name`` of a store. ``begun`` holds what was recorded before the first of its runs, if anything."""

    def __init__(self, store: TableStore, name: str, begun: DataFrame | None = None):
        self.store, self.name, self.begun = store, name, begun

    def _part(self, is_open: bool) -> DataFrame | None:
        runs = [self.store.version_path(self.name, run) for run in self.store.versions(self.name)]
        return self.store.read_split(runs[-1:] if is_open else runs, "open", is_open, BAR_SNAPSHOTS) if runs else None

    def open_versions(self) -> DataFrame | None:
        """The versions that the next run can close."""
        stored = self._part(True)
        return stored if stored is not None or self.begun is None else self.begun.where(IS_OPEN)

    def read(self) -> DataFrame:
        """Every version of every bar."""
        if not self.store.versions(self.name):
            return self.begun if self.begun is not None else self.store.spark.createDataFrame([], BAR_SNAPSHOTS)
        rows = self._part(False).unionByName(self._part(True))
        if self.begun is not None:
            rows = self.begun.where(f"not ({IS_OPEN})").select(*HISTORY_COLUMNS).unionByName(rows)
        return rows

    def extend(self, source: DataFrame, as_of: datetime, check_cols: list[str] | None = None) -> DataFrame:
        """Merge the snapshot ``source`` taken at ``as_of`` into the history and return all of it.

        A run that is stored already is not run again. Runs go forward in
        time: a run before the newest one is refused, as it would have to
        change closed versions.
        """
        number, runs = run_number(as_of), self.store.versions(self.name)
        if number not in runs:
            if runs and number < runs[-1]:
                raise ValueError(f"the history {self.name} already holds a run after {as_of}")
            known = self.open_versions()
            merged = initial_history(source) if known is None else merge_open(known, source, check_cols)
            self.store.write(merged.select(*HISTORY_COLUMNS).withColumn("open", F.col("valid_to").isNull()), self.name, number, ["open"])
        return self.read()
