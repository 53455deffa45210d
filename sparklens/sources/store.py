"""A keyed table in Parquet that takes small merges and remembers its sources.

Rows are dealt into parts by a hash of their key. A merge rewrites only the
parts that hold its keys, each as a new folder, and then adds one entry to the
store's log. The entry names the current folder of every part and the source
that was merged. Readers see a merge only once its entry is there: a job that
dies halfway leaves the table as it was, and a source that is already in the
log is skipped, so a replay neither loses nor doubles rows.

Rows carry an order column; a merge keeps, per key, the row with the greatest
order, so a later version of a record replaces the whole row.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparklens.operators.relational import latest_per_key

ORDER_COL, PART_COL = "_order", "_part"


class KeyedStore:
    """The store at ``path``; ``parts`` counts only when the store is new.

    Choose ``parts`` so that one of them fits into a task.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], parts: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.parts = parts

    def _at(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _entry(self, version: int) -> dict:
        fs, path = self._at(f"log/{version:09d}.json")
        stream = fs.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, version: int, entry: dict) -> None:
        """Write the whole entry under another name first; renaming makes it count."""
        fs, made = self._at(f"log/{uuid.uuid4().hex}.tmp")
        stream = fs.create(made, False)
        stream.write(bytearray(json.dumps(entry).encode()))
        stream.close()
        _, final = self._at(f"log/{version:09d}.json")
        if fs.exists(final) or not fs.rename(made, final):
            raise RuntimeError(f"{self.path}: another job has written version {version}")

    def versions(self) -> list[int]:
        fs, path = self._at("log")
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(int(name[:-5]) for name in names if name.endswith(".json"))

    def current(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def next(self) -> int:
        """The number of the next merge; it grows with every merge, so it can order rows by arrival."""
        return (self.current() or 0) + 1

    def sources(self) -> set[str]:
        """Names of all sources merged so far."""
        found = self.current()
        return set(self._entry(found)["sources"]) if found else set()

    def read(self, with_order: bool = False) -> DataFrame | None:
        found = self.current()
        return self._read(self._entry(found), None, with_order) if found else None

    def _read(self, entry: dict, parts: list[int] | None, with_order: bool) -> DataFrame:
        """The table, or some of its parts; files from before a column was added have nulls there."""
        folders = [folder for part, folder in entry["folders"].items() if parts is None or int(part) in parts]
        schema = StructType.fromJson(entry["schema"])
        df = self.spark.read.schema(schema).parquet(*[f"{self.path}/{f}" for f in folders]) if folders else self.spark.createDataFrame([], schema)
        return df if with_order else df.drop(ORDER_COL)

    def _written(self, folder: str) -> dict[str, str]:
        """The folder of every part that a merge wrote."""
        fs, path = self._at(folder)
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return {name.split("=")[1]: f"{folder}/{name}" for name in names if name.startswith(f"{PART_COL}=")}

    def merge(self, updates: DataFrame, order: Column | None, source: str | None = None) -> int:
        """Merge ``updates``, ordered by ``order``, and return the store's version.

        With a ``source`` that was merged before, nothing happens. With
        ``order=None`` the updates already carry the ``_order`` column.
        """
        found = self.current()
        entry = self._entry(found) if found else {"parts": self.parts, "folders": {}, "sources": [], "schema": None}
        if source is not None and source in entry["sources"]:
            return found
        version = (found or 0) + 1
        part = F.pmod(F.xxhash64(*self.key), F.lit(entry["parts"])).cast("int")
        new = updates if order is None else updates.withColumn(ORDER_COL, order)
        folder = f"data/{version:09d}-{uuid.uuid4().hex}"
        if entry["schema"]:
            new = new.persist()  # read for the parts that it touches, then merged
        try:
            both, count = new, entry["parts"]
            if entry["schema"]:
                touched = [row[0] for row in new.select(part).distinct().collect()]  # at most ``parts`` numbers
                both = self._read(entry, touched, with_order=True).unionByName(new, allowMissingColumns=True)
                count = max(1, len(touched))
            # one shuffle: rows of a part are together, and so are those of a key
            dealt = both.withColumn(PART_COL, part).repartition(count, PART_COL)
            columns = [c for c in both.columns if c not in self.key]
            merged = latest_per_key(dealt, [PART_COL, *self.key], F.col(ORDER_COL), columns)
            merged.write.partitionBy(PART_COL).parquet(f"{self.path}/{folder}")
            written = self._written(folder)
            entry["folders"] |= written
            if written or not entry["schema"]:
                entry["schema"] = merged.drop(PART_COL).schema.jsonValue()
        finally:
            new.unpersist()
        entry["sources"] += [] if source is None else [source]
        self._commit(version, entry)
        return version
