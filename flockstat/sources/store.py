"""A folder of stored tables, each kept as numbered versions of Parquet segments.

Layout: ``<root>/<table>/v=<version>/seg=<segment>/part-*.parquet``.

* ``replace`` writes a complete new version; readers of the previous version
  are never disturbed, so a job may read a table and write its successor.
* ``append`` adds a segment to the current version.  A segment is keyed by
  the caller (for example a micro-batch id), so writing the same segment again
  replaces exactly that segment: appends are idempotent.
* ``read`` opens the highest version with all its segments.
* A segment exists once Spark has put ``_SUCCESS`` beside its files, and a version once it
  has a segment.  So a write that is under way or has failed is never read.

Listing uses the Hadoop file system of the path, so the root can be any
shared file system a cluster uses.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = "v="
_SEGMENT = "seg"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``; none if it does not exist."""
        jpath, fs = self._fs(path)
        if not fs.exists(jpath):
            return []
        return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]

    def versions(self, name: str) -> list[int]:
        found = []
        for child in self.folders(self.table_dir(name)):
            if child.startswith(_VERSION) and child[len(_VERSION):].isdigit():
                version = int(child[len(_VERSION):])
                if self._segments(name, version):
                    found.append(version)
        return sorted(found)

    def _segments(self, name: str, version: int) -> list[str]:
        """Folders of the version's completely written segments."""
        folders = [f"{self.version_dir(name, version)}/{child}" for child in self.folders(self.version_dir(name, version))]
        return [folder for folder in folders if self.has_file(f"{folder}/_SUCCESS")]

    def has_file(self, path: str) -> bool:
        jpath, fs = self._fs(path)
        return fs.exists(jpath)

    def _next_version(self, name: str) -> int:
        """A version number above all that were ever begun."""
        begun = [int(child[len(_VERSION):]) for child in self.folders(self.table_dir(name)) if child[len(_VERSION):].isdigit()]
        return max(begun, default=-1) + 1

    def version_dir(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/{_VERSION}{version:010d}"

    def current_version(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read_version(self, name: str, version: int, schema: StructType | None = None) -> DataFrame:
        path = self.version_dir(name, version)
        reader = self.spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(StructType(schema.fields + [
                f for f in [_segment_field()] if f.name not in schema.fieldNames()]))
        return reader.parquet(*self._segments(name, version)).drop(_SEGMENT)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
        return self.read_version(name, version, schema)

    def write_version(self, name: str, version: int, df: DataFrame, segment: str = "base") -> DataFrame:
        """Write ``df`` as the whole of ``version`` (replacing that version's segment)."""
        path = f"{self.version_dir(name, version)}/{_SEGMENT}={segment}"
        df.write.mode("overwrite").parquet(path)
        return self.read_version(name, version, df.schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as a new version of ``name`` and return the stored rows."""
        return self.write_version(name, self._next_version(name), df)

    def append(self, name: str, df: DataFrame, segment: str) -> None:
        """Add (or re-write) segment ``segment`` of the current version of ``name``."""
        current = self.current_version(name)
        version = 0 if current is None else current
        df.write.mode("overwrite").parquet(f"{self.version_dir(name, version)}/{_SEGMENT}={segment}")

    def segment_dir(self, name: str, segment: str, version: int | None = None) -> str:
        version = self.current_version(name) if version is None else version
        return f"{self.version_dir(name, version)}/{_SEGMENT}={segment}"

    def read_segment(self, name: str, segment: str, schema: StructType | None = None) -> DataFrame:
        """The rows of one segment of the current version."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.segment_dir(name, segment))

    def write_side_table(self, name: str, df: DataFrame) -> str:
        """Write a report table (quarantine, rejections) as a new version; returns its folder."""
        path = f"{self.version_dir(name, self._next_version(name))}/{_SEGMENT}=base"
        df.write.mode("overwrite").parquet(path)
        return path


def text_file_replacer(spark: SparkSession, path: str) -> Callable[[str], None]:
    """A function that puts a text in the file ``path`` in one step: readers find the old text or the new one.

    The file system is looked up once, so replacing the file very often stays cheap.
    """
    context = spark.sparkContext
    hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    target, beside = hadoop.Path(path), hadoop.Path(path + ".next")
    files = target.getFileSystem(conf)
    if files.getUri().getScheme() == "file":
        local = Path(target.toUri().getPath())
        local.parent.mkdir(parents=True, exist_ok=True)
        new = local.with_name(local.name + ".next")

        def replace_local(text: str) -> None:
            new.write_text(text, encoding="utf-8", newline="")
            new.replace(local)

        return replace_local
    options = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    names = hadoop.FileContext.getFileContext(files.getUri(), conf)

    def replace(text: str) -> None:
        stream = files.create(beside, True)
        stream.write(bytearray(text.encode()))
        stream.close()
        names.rename(beside, target, options)

    return replace


def replace_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Put ``text`` in the file ``path`` in one step."""
    text_file_replacer(spark, path)(text)


def _segment_field():
    from pyspark.sql.types import StringType, StructField

    return StructField(_SEGMENT, StringType())
