"""Where jobs publish their outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from barsmith.session import warehouse_root
from barsmith.sources.store import TableStore


# Names the layout of published tables and stream state. Raise it only when stored
# outputs can no longer be read; a new release of the code keeps using them.
FORMAT_VERSION = 1


def scope_tag(tables_dir: str) -> str:
    """Names the outputs derived from one folder of input tables."""
    return hashlib.sha1(f"{tables_dir.rstrip('/')}|{FORMAT_VERSION}".encode()).hexdigest()[:12]


def job_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """The store of published outputs derived from one folder of input tables."""
    return TableStore(spark, f"{warehouse_root(spark)}/{scope_tag(tables_dir)}")
