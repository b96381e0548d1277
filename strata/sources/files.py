"""JSON-lines landing files: writing them from landing tables, announcing and reading them.

Landing files are written by executors, one task per group of files:
rows are shuffled by file, sorted by line within each task and streamed to
the file system a batch at a time, so no file is ever held whole in memory
and no line passes through the driver. A file is first written under a
temporary name and then moved into place, so a reader never sees half a
file, and an existing file is never rewritten.

Files that have landed are announced in lists, which name each file with its
landing time and number of lines, so arrival order is data and doesn't hang on
the file system's clock. A refresh takes one list at a time.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.values import utc_date
from strata.sources.hadoop import exists, make_dirs, write_text_once
from strata.sources.schemas import ENTITIES

# The file writer runs in Python workers; shipping this module with it by value
# means executors need nothing installed beyond PySpark, pandas and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WRITE_RESULT_SCHEMA = "file_path string, written boolean"


def landing_lines(landing: dict[str, DataFrame]) -> DataFrame:
    """The landing tables of all feeds as one DataFrame with an ``entity`` column."""
    frames = [
        landing[e].select(F.lit(e).alias("entity"), "file_path", "line_no", "landed_at", "raw_line")
        for e in ENTITIES
        if e in landing
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def landed_files(lines: DataFrame) -> DataFrame:
    """One row per landing file: its landing time, line count and size in bytes
    (UTF-8 lines, each followed by a newline)."""
    return lines.groupBy("entity", "file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.octet_length("raw_line") + F.lit(1)).cast("bigint").alias("bytes"),
    )


def _filesystem(root: str):
    from pyarrow import fs

    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), os.path.abspath(root)


def _file_writer(root: str):
    """A mapInPandas function writing the lines of each file it sees, in order."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = _filesystem(root)
        current = None  # (file_path, stream, tmp, final) of the open file
        results: list[tuple[str, bool]] = []

        def close(entry) -> None:
            _, stream, tmp, final = entry
            if stream is not None:
                stream.close()
                filesystem.move(tmp, final)

        for pdf in batches:
            for path, group in pdf.groupby("file_path", sort=False):
                if current is None or current[0] != path:
                    if current is not None:
                        close(current)
                    final = f"{base}/{path}"
                    exists = filesystem.get_file_info(final).type != pafs.FileType.NotFound
                    if exists:
                        current = (path, None, None, final)
                        results.append((path, False))
                    else:
                        filesystem.create_dir(final.rsplit("/", 1)[0], recursive=True)
                        # Spark's readers skip names that begin with an underscore.
                        folder, name = final.rsplit("/", 1)
                        tmp = f"{folder}/_{name}.{uuid.uuid4().hex}"
                        current = (path, filesystem.open_output_stream(tmp), tmp, final)
                        results.append((path, True))
                stream = current[1]
                if stream is not None:
                    data = "".join(line + "\n" for line in group["raw_line"])
                    stream.write(data.encode("utf-8"))
        if current is not None:
            close(current)
        yield pd.DataFrame(results, columns=["file_path", "written"])

    return write


def write_landing_files(lines: DataFrame, landing_root: str, n_files: int, files_per_task: int = 64) -> int:
    """Write the lines' files that are not yet present under ``landing_root``; the
    number of files written."""
    written = (
        lines.repartition(max(1, -(-n_files // files_per_task)), "file_path")
        .sortWithinPartitions("file_path", "line_no")
        .select("file_path", "raw_line")
        .mapInPandas(_file_writer(landing_root), _WRITE_RESULT_SCHEMA)
    )
    return written.filter(F.col("written")).count()


ARRIVALS_SCHEMA = "file_path string, landed_at timestamp, line_count bigint"


def arrivals_dir(landing_root: str, entity: str) -> str:
    return f"{landing_root}/arrivals/{entity}"


def not_announced(files: DataFrame, landing_root: str) -> DataFrame:
    """Files (by ``file_path``) that no list names yet."""
    spark = files.sparkSession
    for entity in ENTITIES:
        make_dirs(spark, arrivals_dir(landing_root, entity))
    lists = spark.read.schema("file_path string").json([arrivals_dir(landing_root, e) for e in ENTITIES])
    return files.join(lists, "file_path", "left_anti")


def announce_files(files: DataFrame, landing_root: str, per_date: bool = False) -> int:
    """Name ``files`` in one new list per feed, or with ``per_date`` one per feed
    and landing date, oldest date first; the number of lists.

    Names pass through the driver one partition at a time, as they do in any
    file stream source.
    """
    spark = files.sparkSession
    day = utc_date("landed_at") if per_date else F.lit(f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H%M%S}")
    entries = files.select(
        day.cast("string").alias("day"),
        "entity",
        F.to_json(F.struct("file_path", "landed_at", "line_count")).alias("entry"),
    )
    written = 0
    rows = entries.orderBy("day", "entity", "entry").toLocalIterator()
    for (day, entity), group in itertools.groupby(rows, key=lambda r: (r["day"], r["entity"])):
        text = "".join(r["entry"] + "\n" for r in group)
        names = (f"{arrivals_dir(landing_root, entity)}/{day}-{n:03d}.json" for n in itertools.count())
        write_text_once(spark, next(name for name in names if not exists(spark, name)), text)
        written += 1
    return written


def land_files(landing: dict[str, DataFrame], landing_root: str, per_date: bool = False, files_per_task: int = 64) -> int:
    """Write and announce all landing files not landed before; the number of new lists
    (see :func:`announce_files`).

    A run that stopped between the two is completed by the next one.
    """
    lines = landing_lines(landing)
    new = not_announced(landed_files(lines), landing_root).persist()
    try:
        n_files = new.count()
        if not n_files:
            return 0
        write_landing_files(lines.join(new.select("file_path"), "file_path", "left_semi"), landing_root, n_files, files_per_task)
        return announce_files(new, landing_root, per_date)
    finally:
        new.unpersist()


def land_json_batches(
    landing: dict[str, DataFrame],
    landing_root: str,
    files_per_task: int = 64,
) -> DataFrame:
    """Write every landing file under ``landing_root`` at its ``file_path`` and
    return one row per file (entity, file_path, landed_at, line_count, bytes).

    Files already present are left as they are, so a second run writes
    nothing and returns the same rows. Files become available to a refresh in
    the order of ``landed_at``.
    """
    land_files(landing, landing_root, per_date=True, files_per_task=files_per_task)
    files = landed_files(landing_lines(landing))
    return files.select("entity", "file_path", "landed_at", "line_count", "bytes")


def read_landed_lines(spark: SparkSession, landing_root: str, arrivals: list[tuple]) -> DataFrame:
    """All lines of the listed files (``file_path`` and ``landed_at`` of each), with their arrival position.

    Large files are read in splits. A line's position is its split's offset in
    the file and its place in the split, which orders lines as the file does.
    """
    raw = spark.read.option("lineSep", "\n").text([f"{landing_root}/{path}" for path, _ in arrivals])
    # The metadata gives an encoded URI; a plus sign in it is just that.
    full_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = raw.select(
        F.col("value").alias("raw_line"),
        F.concat(F.lit("landing/"), F.element_at(F.split(full_path, "/landing/"), -1)).alias("file_path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("line_no"),
    )
    times = spark.createDataFrame(arrivals, "file_path string, landed_at timestamp")
    # The list came through the driver, so it is small enough to go to every task. Lines then
    # stay in their splits: dealt out by file, those of the largest one would meet in one task.
    return lines.join(F.broadcast(times), "file_path", "left")


def arrival_of_landed_line() -> Column:
    """Arrival position of a line of a landed file, in the shape of a landing table's."""
    return F.struct(
        F.col("landed_at").alias("landed_at"),
        F.col("file_path").alias("file"),
        F.col("offset").alias("offset"),
        F.col("line_no").alias("line"),
    )
