"""A table keyed by one or more columns, kept as committed delta folders plus a compacted base.

Incremental loads, customer master merges and streaming sinks all write to a
keyed table.  Each load step writes its rows once, into its own folder named
by a tag (an arrival day, a zero-padded micro-batch id; tags sort as text in
step order).  A replay of the same step overwrites the same folder, so a step
applied twice changes nothing.  Spark marks a folder committed by writing
``_SUCCESS`` when the write job commits; folders without it are ignored, so a
step that died half-way is invisible until it is rerun.

The table's contents are ``combine`` applied to all committed rows: by
default the row with the greatest ordering value per key, an aggregate that
Spark combines map-side.  ``combine`` must be associative, so ``compact`` can
fold everything up to the latest step into a base folder; readers then take
the newest committed base and only the steps after it, and the cost of a
read stays bounded however many steps have run.  Steps and bases that a run
wrote itself are removed at the second compaction after them, so its folders
stay bounded too; until then, readers that began earlier still find them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlens.operators.dedupe import latest_per_key

_PART = "part-"
_BASE = "base-"


class KeyedTable:
    """Table under ``path`` whose rows are identified by ``keys``.

    ``order_col`` decides which of a key's rows is current (greatest wins)
    unless ``combine`` is given, which then maps all rows to the current rows
    and must give the same result when applied in stages.  Files are sorted by
    ``sort_by`` when given, so that a filter on it skips most of their contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        order_col: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order_col = order_col
        self.schema = schema
        self._combine = combine
        self._sort_by = sort_by
        self._written: set[str] = set()  # folders that this run made

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self, prefix: str) -> list[str]:
        jvm, root, fs = self._fs()
        hadoop = jvm.org.apache.hadoop.fs
        marks = fs.globStatus(hadoop.Path(root, f"{prefix}*/_SUCCESS"))
        # One call for all names: a table may have a step for every day of many years.
        names = jvm.org.apache.commons.lang3.ArrayUtils.toString(hadoop.FileUtil.stat2Paths(marks)) if marks else ""
        return sorted(re.findall(rf"/{prefix}([^/]+)/_SUCCESS", names))

    def committed_tags(self) -> list[str]:
        """Tags of every committed step, in step order."""
        return self._committed(_PART)

    def base_tag(self) -> str | None:
        """Tag of the newest committed base, or None before the first compaction."""
        bases = self._committed(_BASE)
        return bases[-1] if bases else None

    def write(self, rows: DataFrame, tag: str) -> None:
        """Write one load step's rows under ``tag``, replacing an earlier attempt of the same step."""
        self._write_folder(rows, f"{_PART}{tag}")

    def _write_folder(self, rows: DataFrame, name: str) -> None:
        rows = rows.select(*self.schema.fieldNames())
        if self._sort_by:
            rows = rows.sortWithinPartitions(self._sort_by)
        if not self.exists(name):
            self._written.add(name)
        rows.write.mode("overwrite").parquet(os.path.join(self.path, name))

    def _remove_folded(self, base: str) -> None:
        """Remove what this run wrote and ``base`` has replaced."""
        jvm, root, fs = self._fs()
        for name in sorted(self._written):
            if name.startswith(_PART) and name <= f"{_PART}{base}" or name.startswith(_BASE) and name < f"{_BASE}{base}":
                fs.delete(jvm.org.apache.hadoop.fs.Path(root, name), True)
                self._written.remove(name)

    def exists(self, name: str) -> bool:
        """Whether the table's folder holds ``name``."""
        jvm, root, fs = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(root, name))

    def next_tag(self) -> str:
        """A tag after every committed step, for tables whose steps are numbered."""
        tags = self.committed_tags()
        return f"{int(tags[-1]) + 1 if tags else 0:08d}"

    def rows(self, upto: str | None = None) -> DataFrame:
        """The newest base and every committed step after it (up to step ``upto`` when given)."""
        base = self.base_tag()
        paths = [os.path.join(self.path, f"{_BASE}{base}")] if base is not None else []
        paths += [
            os.path.join(self.path, f"{_PART}{t}")
            for t in self.committed_tags()
            if (base is None or t > base) and (upto is None or t <= upto)
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def combine(self, rows: DataFrame) -> DataFrame:
        if self._combine is not None:
            return self._combine(rows)
        return latest_per_key(rows, self.keys, self.order_col)

    def current(self) -> DataFrame:
        """The table's contents: ``combine`` over the base and the steps after it."""
        return self.combine(self.rows())

    def steps_since_base(self) -> int:
        base = self.base_tag()
        return sum(1 for t in self.committed_tags() if base is None or t > base)

    def compact(self) -> str | None:
        """Fold the current contents into a base tagged with the latest step; returns that tag."""
        tags = self.committed_tags()
        if not tags:
            return None
        last, base = tags[-1], self.base_tag()
        if base == last:
            return last
        # Exactly the steps up to ``last``: a step committed meanwhile stays outside the base.
        current = self.combine(self.rows(upto=last))
        self._write_folder(current, f"{_BASE}{last}")
        if base is not None:
            self._remove_folded(base)
        return last

    def compact_if_needed(self, max_steps: int | None) -> None:
        """Compact once more than ``max_steps`` steps have accumulated after the base."""
        if max_steps and self.steps_since_base() > max_steps:
            self.compact()
