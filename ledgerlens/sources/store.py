"""A versioned ledger table in a shared folder.

Ledger files are immutable, so every change writes a whole new version and
never overwrites the version being read.  A version becomes visible only
when its commit record is written, after its data: a job stopped before the
commit leaves an unreferenced data folder and the previous version stays
current.  Commit records carry what a rerun needs to resume: the highest id
ever issued, whether files were imported (their names lie in a table beside
it) and the applied change batches.

Layout under ``root``::

    data/<attempt>/           Parquet ledger of one write attempt
    commits/version=N/        one-row Parquet commit record of version N
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import run_id
from ledgerlens.sources.ledger import conform_ledger

COMMIT_SCHEMA = T.StructType([
    T.StructField("data_path", T.StringType()),
    T.StructField("max_id", T.LongType()),
    T.StructField("imports", T.BooleanType()),
    T.StructField("batches", T.ArrayType(T.LongType())),
])


@dataclass
class Version:
    number: int
    data_path: str | None
    max_id: int | None
    imports: bool = False
    batches: list[int] = field(default_factory=list)


class LedgerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(
                T.StructType([*COMMIT_SCHEMA.fields, T.StructField("version", T.IntegerType())])
            ).parquet(f"{self.root}/commits")
        except AnalysisException:
            return None

    def history(self) -> list[Version]:
        """All committed versions, oldest first (one small row each)."""
        commits = self._commits()
        if commits is None:
            return []
        rows = commits.orderBy("version").collect()
        return [Version(r["version"], r["data_path"], r["max_id"], bool(r["imports"]), list(r["batches"] or [])) for r in rows]

    def current(self) -> Version | None:
        h = self.history()
        return h[-1] if h else None

    def imported_files(self) -> DataFrame:
        """Names of every file recorded as imported by a committed version."""
        paths = [self.side_path("files", v.data_path.rsplit("/", 1)[1]) for v in self.history() if v.imports]
        if not paths:
            return self.spark.createDataFrame([], "file_name string")
        return self.spark.read.schema("file_name string").parquet(*paths)

    def applied_batches(self) -> set[int]:
        return {b for v in self.history() for b in v.batches}

    def read(self, version: Version) -> DataFrame:
        return conform_ledger(self.spark.read.parquet(version.data_path))

    def side_path(self, kind: str, attempt: str) -> str:
        """Folder for a side table (rejects, counts, reports) of one write attempt."""
        return f"{self.root}/{kind}/{attempt}"

    def commit(self, ledger: DataFrame, max_id: int | None, imports: bool = False, batches=(),
               attempt: str | None = None) -> Version:
        """Write ``ledger`` as the next version and commit it."""
        prev = self.current()
        number = (prev.number + 1) if prev else 1
        data_path = f"{self.root}/data/{attempt or run_id()}"
        conform_ledger(ledger).write.mode("errorifexists").parquet(data_path)
        record = self.spark.createDataFrame(
            [(data_path, max_id, imports, [int(b) for b in batches])], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/commits/version={number}")
        return Version(number, data_path, max_id, imports, list(batches))
