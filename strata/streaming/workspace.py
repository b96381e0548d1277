"""Where a lakehouse keeps its landing files, tables and streaming progress.

The root lives under the cluster's shared ``spark.checkpoint.dir`` so that
every executor and a restarted driver see the same files. Only a local-mode
session without that setting gets a fresh temporary folder, which is also
recorded as the session's checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from strata.sources.files import arrivals_dir
from strata.sources.hadoop import exists

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions only."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder on shared storage; lakehouse tables and "
            "streaming progress must survive executor and driver loss"
        )
    root = tempfile.mkdtemp(prefix="strata-")
    spark.conf.set(CHECKPOINT_DIR_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


@dataclass(frozen=True)
class Workspace:
    """Folder layout of one lakehouse: landing files, tables and checkpoints."""

    root: str
    database: str
    generation: int = 0

    @classmethod
    def create(cls, spark: SparkSession, name: str | None = None, database: str | None = None) -> Workspace:
        """A workspace under the shared root; a new unique one when ``name`` is None."""
        run = name or f"run-{uuid.uuid4().hex[:12]}"
        db = database or f"lakehouse_{run.replace('-', '_')}"
        ws = cls(f"{shared_root(spark)}/strata/{run}", db)
        while name and exists(spark, ws.next_generation().marker):
            ws = ws.next_generation()
        return ws

    @property
    def marker(self) -> str:
        """A file that stands for a finished rebuild, from which later refreshes go on."""
        return f"{self._generation_root}/rebuilt"

    def next_generation(self) -> Workspace:
        """The same landing files and database, with new folders for tables and progress."""
        return replace(self, generation=self.generation + 1)

    @property
    def _generation_root(self) -> str:
        return f"{self.root}/generation-{self.generation}"

    @property
    def landing_root(self) -> str:
        """Folder under which landing files keep their ``landing/<entity>/…`` paths."""
        return self.root

    def landing_dir(self, entity: str) -> str:
        return f"{self.root}/landing/{entity}"

    def arrivals_dir(self, entity: str) -> str:
        """Lists of landed files, one list per feed and landing date."""
        return arrivals_dir(self.root, entity)

    def log_dir(self, table: str) -> str:
        """One entry per micro-batch of a streaming table."""
        return f"{self._generation_root}/refresh_log/{table}"

    def table_dir(self, table: str, rewrites: int = 0) -> str:
        """Folder of a table's rows, after it was rewritten that many times."""
        return f"{self._generation_root}/tables/{table}" + (f".{rewrites}" if rewrites else "")

    def checkpoint(self, query: str) -> str:
        return f"{self._generation_root}/checkpoints/{query}"
