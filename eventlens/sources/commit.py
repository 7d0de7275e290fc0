"""Exactly-once appends of one batch to several partitioned tables.

Without a transactional table format, a batch is committed in three steps:

1. every table's rows are written to a fresh staging attempt
   ``<root>/_staging/<batch>/<attempt>/<table>/date=.../``, together with the
   list of landing files the batch covers;
2. a marker ``<root>/_staging/<batch>/_CHOSEN`` naming one complete attempt
   is created exclusively, so exactly one attempt is ever used;
3. each staged file is renamed into ``<root>/<table>/date=.../`` under a name
   that starts with the batch key.

Renames are atomic and file names carry the batch key, so a restart that
finds a chosen but unfinished batch moves only the files still missing.
Spark readers skip names starting with ``_`` or ``.``, so nothing staged is
ever read as table data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.tables import cluster_by_date, spread_small_writes

CHOSEN = "_CHOSEN"
FILES = "_FILES"
THREADS = 8


def _side_by_side(spark: SparkSession, do: Callable, items: Iterable) -> None:
    """``do`` each item in one of a few threads; their Spark jobs belong to the caller's job group."""
    with ThreadPoolExecutor(THREADS) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(do), item) for item in items]:
            done.result()


class _Fs:
    """The Hadoop file system of a path, through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self.path(path).getFileSystem(self.conf)

    def path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def create_exclusive(self, p: str, text: str) -> bool:
        """Create ``p`` holding ``text`` unless it exists; True when this call created it."""
        try:
            out = self.fs.create(self.path(p), False)
        except Py4JJavaError:
            if self.exists(p):
                return False
            raise
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def data_files(self, root: str):
        """(relative path, status) of visible data files under ``root``."""
        if not self.exists(root):
            return []
        base = self.fs.makeQualified(self.path(root)).toString().rstrip("/") + "/"
        found = []
        it = self.fs.listFiles(self.path(root), True)
        while it.hasNext():
            status = it.next()
            full = status.getPath().toString()
            rel = full[len(base) :] if full.startswith(base) else status.getPath().getName()
            if any(part.startswith(("_", ".")) for part in rel.split("/")):
                continue
            found.append(rel)
        return found

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def move(self, src: str, dest: str) -> None:
        if self.exists(dest):
            return
        parent = self.path(dest).getParent()
        self.fs.mkdirs(parent)
        if not self.fs.rename(self.path(src), self.path(dest)) and not self.exists(dest):
            raise OSError(f"could not move {src} to {dest}")


def stream_batch_key(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A key for a micro-batch that no other stream into the same tables shares.

    Spark gives each new checkpoint an id of its own and keeps it there, so a
    restart finds its batches again and a second stream never takes them for its own.
    """
    stream = json.loads(_Fs(spark, checkpoint).read_text(f"{checkpoint.rstrip('/')}/metadata"))["id"]
    return f"{stream}-{batch_id:012d}"


def staging_root(root: str) -> str:
    return f"{root.rstrip('/')}/_staging"


def stage_batch(
    spark: SparkSession,
    root: str,
    batch_key: str,
    frames: dict[str, DataFrame],
    files: list[str],
    num_partitions: int | None = None,
) -> str:
    """Write one batch's frames to a new staging attempt and choose it unless one is chosen.

    Frames with a ``date`` column are partitioned by it. Returns the chosen attempt.
    """
    fs = _Fs(spark, root)
    base = f"{staging_root(root)}/{batch_key}"
    if not fs.exists(f"{base}/{CHOSEN}"):
        attempt = uuid.uuid4().hex

        def write(frame: tuple[str, DataFrame]) -> None:
            name, rows = frame
            target = f"{base}/{attempt}/{name}"
            if "date" in rows.columns:
                cluster_by_date(rows, num_partitions).write.mode("errorifexists").partitionBy("date").parquet(target)
            else:
                rows.write.mode("errorifexists").parquet(target)

        with spread_small_writes(spark):
            _side_by_side(spark, write, frames.items())
        if not fs.create_exclusive(f"{base}/{attempt}/{FILES}", "\n".join(files)):
            raise FileExistsError(f"{base}/{attempt}/{FILES}")
        fs.create_exclusive(f"{base}/{CHOSEN}", attempt)
    return fs.read_text(f"{base}/{CHOSEN}").strip()


def publish_batch(spark: SparkSession, root: str, batch_key: str) -> list[str]:
    """Move the chosen attempt's files into ``<root>/<name>``; returns the batch's landing files."""
    fs = _Fs(spark, root)
    base = f"{staging_root(root)}/{batch_key}"
    attempt = fs.read_text(f"{base}/{CHOSEN}").strip()
    moves = []
    for name in fs.children(f"{base}/{attempt}"):
        if name.startswith(("_", ".")):
            continue
        src_root = f"{base}/{attempt}/{name}"
        for rel in fs.data_files(src_root):
            folder, _, file_name = rel.rpartition("/")
            dest_dir = f"{root.rstrip('/')}/{name}" + (f"/{folder}" if folder else "")
            moves.append((f"{src_root}/{rel}", f"{dest_dir}/{batch_key}-{file_name}"))
    _side_by_side(spark, lambda move: fs.move(*move), moves)
    files_path = f"{base}/{attempt}/{FILES}"
    return [f for f in fs.read_text(files_path).split("\n") if f] if fs.exists(files_path) else []


def chosen_batches(spark: SparkSession, root: str) -> list[str]:
    """Batch keys whose staging attempt has been chosen (complete or still being published)."""
    fs = _Fs(spark, root)
    return [b for b in fs.children(staging_root(root)) if fs.exists(f"{staging_root(root)}/{b}/{CHOSEN}")]
