"""Writing mart tables.

All tables are Parquet. A table is either replaced whole (dimensions, the
catalogue copy, the legacy fact) or one load year at a time (staging and the
two facts). A yearly table is a folder with one ``load_year=<Y>`` subfolder
per year, so a reload overwrites exactly that subfolder: other years are not
touched, and a year whose new result is empty ends up empty rather than
keeping stale rows (which a dynamic partition overwrite would do).

Tables are stored ordered by their join keys: rows are range-partitioned on
the keys and sorted within each file, so Parquet min/max statistics let later
readers skip row groups on key and date filters.
"""

from __future__ import annotations

import re
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import contextmanager
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.session import require_checkpoint_root


class UniqueKeyViolation(RuntimeError):
    """A key that must be unique occurs more than once; nothing was written."""


#: What a table is stored ordered by: columns, or functions that give an expression.
Keys = Sequence[str | Callable[[], Column]]


def _ordered(df: DataFrame, keys: Keys | None, parts: int | None = None) -> DataFrame:
    if not keys:
        return df
    order = [k() if callable(k) else F.col(k) for k in keys]
    return df.repartitionByRange(*([parts] if parts else []), *order).sortWithinPartitions(*order)


#: Months are counted from here; earlier dates share the first one.
FIRST_MONTH, MONTH_BITS = 1990 * 12, 10


def interleaved(first: str, second: str) -> Callable[[], Column]:
    """An order in which rows near each other have both dates near each other.

    It alternates the bits of the two dates' months. Files of rows in this order span
    few months of either date, so a search by one date alone skips most of them.
    """
    def month(day: str) -> Column:
        found = F.year(day) * 12 + F.month(day) - FIRST_MONTH
        return F.coalesce(F.greatest(F.lit(1), F.least(found, F.lit((1 << MONTH_BITS) - 1))), F.lit(0))

    def order() -> Column:
        bits = [F.shiftleft(F.shiftright(month(day), i).bitwiseAND(1), 2 * i + at)
                for i in range(MONTH_BITS) for at, day in ((1, first), (0, second))]
        return reduce(Column.bitwiseOR, bits)
    return order


def write_clustered(df: DataFrame, path: str, keys: Keys | None = None,
                    mode: str = "overwrite", parts: int | None = None) -> None:
    """Write ``df`` as Parquet files (``parts`` of them, if given) range-ordered by ``keys``."""
    _ordered(df, keys, parts).write.mode(mode).parquet(path)


def replace_table(df: DataFrame, path: str, keys: Keys | None = None) -> None:
    """Replace the table at ``path`` whole with ``df``."""
    write_clustered(df, path, keys, mode="overwrite")


def append_rows(df: DataFrame, path: str, keys: Keys | None = None) -> None:
    """Add the rows of ``df`` to the table at ``path``."""
    write_clustered(df, path, keys, mode="append")


def year_path(path: str, year: int) -> str:
    return f"{path.rstrip('/')}/load_year={int(year)}"


def replace_year(df: DataFrame, path: str, year: int,
                 keys: Keys | None = None) -> None:
    """Replace load year ``year`` of the yearly table at ``path`` with ``df``.

    ``df`` may hold other years; only rows of ``year`` are written, without
    the ``load_year`` column (the folder name carries it).
    """
    rows = df.where(F.col("load_year") == F.lit(int(year))).drop("load_year")
    write_clustered(rows, year_path(path, year), keys, mode="overwrite")


def _file_system(spark: SparkSession, path: str):
    """Hadoop's (file system, path) for ``path``."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def file_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the files and folders in the folder ``path``; none if it does not exist."""
    files, folder = _file_system(spark, path)
    return {f.getPath().getName() for f in files.listStatus(folder)} if files.exists(folder) else set()


def replace_years(df: DataFrame, path: str, years: Sequence[int],
                  keys: Keys | None = None) -> dict[int, int]:
    """Replace load years ``years`` of the yearly table at ``path`` in one write.

    Rows of other years in ``df`` are ignored. Years are written with a
    dynamic partition overwrite, so folders of years not in ``years`` are
    left alone. A dynamic overwrite also leaves alone a year for which
    ``df`` has no rows; such a year is recognised by having no new data file
    after the write and is overwritten with an empty file, so no stale rows
    survive. Returns the row count per written year.
    """
    spark = df.sparkSession
    years = sorted({int(y) for y in years})
    before = {y: file_names(spark, year_path(path, y)) for y in years}
    rows = df.where(F.col("load_year").isin(*years))
    (_ordered(rows, ["load_year", *(keys or [])])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_year").parquet(path))
    for y in years:
        if before[y] and file_names(spark, year_path(path, y)) <= before[y]:
            replace_year(df.limit(0), path, y)
    counts = {y: 0 for y in years}
    written = (spark.read.schema(df.schema).parquet(path)
               .where(F.col("load_year").isin(*years))
               .groupBy("load_year").count().collect())
    for r in written:
        counts[int(r["load_year"])] = int(r["count"])
    return counts


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a mart table; yearly tables get their ``load_year`` column back."""
    return spark.read.parquet(path)


def read_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Read one year of a yearly table, with its ``load_year`` column."""
    return (spark.read.parquet(year_path(path, year))
            .withColumn("load_year", F.lit(int(year))))


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, lineage cut.

    Spark deletes the stored rows once nothing refers to them when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    require_checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: A lock that was not renewed for so many seconds belongs to a load that died.
LOCK_SECONDS = 60

#: Seconds before a new lock is read back: far more than another load takes between
#: looking at a lock file and writing it.
SETTLE_SECONDS = 0.2

_IN_PROCESS: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


class LockLost(RuntimeError):
    """Another load took the lock over, because it was not renewed in time."""


class _LockFile:
    """A file that names the load that holds a store."""

    def __init__(self, spark: SparkSession, path: str):
        self.files, self.path = _file_system(spark, path)
        if self.files.getScheme() == "file":  # without checksum files, which two writers could mix up
            self.files = self.files.getRawFileSystem()
        self.owner, self.missing = uuid.uuid4().hex, 0

    def write(self, overwrite: bool) -> bool:
        """Name this load in the file; False if it exists and may not be overwritten. Other errors are raised."""
        try:
            out = self.files.create(self.path, overwrite)
        except Py4JJavaError as error:
            # A folder that cannot hold the file may look like a file that was there and is gone.
            self.missing = 0 if self.files.exists(self.path) else self.missing + 1
            if self.missing < 5 and re.search("AlreadyExists|AlreadyBeingCreated", error.java_exception.getClass().getName()):
                return False
            raise
        out.write(self.owner.encode())
        out.close()
        return True

    def is_mine(self) -> bool:
        try:
            stream = self.files.open(self.path)
        except Py4JJavaError:
            return False
        found = bytes(stream.readNBytes(len(self.owner)))
        stream.close()
        return found == self.owner.encode()

    def age(self) -> float:
        """Seconds since the file was written; 0 if it is gone."""
        try:
            return time.time() - self.files.getFileStatus(self.path).getModificationTime() / 1000
        except Py4JJavaError:
            return 0.0

    def acquire(self) -> None:
        while True:
            if self.write(overwrite=self.age() > LOCK_SECONDS):
                time.sleep(SETTLE_SECONDS)
                if self.is_mine():  # of loads that wrote together, the last one's name stays
                    return
            time.sleep(SETTLE_SECONDS)


@contextmanager
def exclusive(spark: SparkSession, root: str):
    """Hold the lock of the store at ``root``; waits while another load holds it.

    The lock is a file beside the store, so it also holds between applications. It is
    renewed by writing it again, which every file system supports. A load whose lock
    was taken over, as after a long pause, fails with ``LockLost``.
    """
    path = f"{root.rstrip('/')}.lock"
    with _IN_PROCESS[path]:
        lock, done = _LockFile(spark, path), threading.Event()
        lock.acquire()

        def renew() -> None:
            while not done.wait(LOCK_SECONDS / 4) and lock.is_mine():
                lock.write(overwrite=True)

        keeper = threading.Thread(target=renew, daemon=True)
        keeper.start()
        try:
            yield
        finally:
            done.set()
            keeper.join()
            mine = lock.is_mine()
            if mine:
                lock.files.delete(lock.path, False)
        if not mine:
            raise LockLost(path)


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Make the tables in the folder ``version`` of ``root`` the current ones, all at once.

    A version is published by one new, empty file that names it. Nothing is
    overwritten or renamed, so readers find the former version or the new one.
    """
    number = max((int(n.split(".")[0]) for n in file_names(spark, f"{root}/published")), default=0) + 1
    files, path = _file_system(spark, f"{root}/published/{number:012d}.{version}")
    files.create(path, False).close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of ``root`` whose tables were published last, if any."""
    names = file_names(spark, f"{root}/published")
    return max(names).split(".", 1)[1] if names else None


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts.

    Nulls count as one value each key position, as a unique index would.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def assert_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``UniqueKeyViolation`` if ``keys`` repeat in ``df``.

    Only a handful of offending keys travel to the driver, for the message.
    """
    sample = check_unique(df, keys).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise UniqueKeyViolation(f"{table_name}: repeated key {list(keys)}: {shown}")
