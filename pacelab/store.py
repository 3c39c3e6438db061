"""Named tables that later runs find, read by part and replace part by part.

A table consists of parts, such as editions. Every update writes its new parts
into a folder of its own and then adds one small file to the list of commits,
which switches all of its parts, in all of its tables, at once. Nothing is ever
written in place: a stopped update leaves the older parts readable, and readers
keep the rows they started with. One update may run at a time.

    <folder>/commits                               what each update put in place
    <folder>/tables/<name>/run=<id>/race=../year=..    the rows
"""

from __future__ import annotations

import functools
import json
import operator
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacelab.course import EDITION

ENTRY = "version long, run string, name string, keys array<string>, part string, rows long, digest string, schema string, source string"


@dataclass(frozen=True)
class Part:
    """A part in its current state; ``version`` is the number of the update that wrote it."""

    values: tuple
    version: int
    run: str
    rows: int
    digest: str


def digests(rows: DataFrame, keys: Iterable[str]) -> dict[tuple, tuple[int, str]]:
    """Number of rows and a digest per part; repeated rows count, the order of rows doesn't."""
    nulls = F.array(*[F.isnull(c) for c in rows.columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), *rows.columns, nulls).cast("decimal(38,0)")) for seed in (0, 1)]
    found = rows.groupBy(*keys).agg(F.count("*").alias("_rows"), F.concat_ws(":", *sums).alias("_digest"))
    return {tuple(r[k] for k in keys): (r["_rows"], r["_digest"]) for r in found.collect()}


def save_parquet(rows: DataFrame, path: str, keys: Iterable[str]) -> None:
    rows.write.partitionBy(*keys).parquet(path)


def load_parquet(spark: SparkSession, paths: list[str], schema: StructType, root: str) -> DataFrame:
    """Rows of some runs; the schema has the stored columns first, then ``run`` and the keys."""
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


class TableStore:
    """The tables in one folder, which all executors must share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(ENTRY).parquet(f"{self.folder}/commits")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], ENTRY)

    def version(self) -> int:
        """The number of updates so far."""
        return self._commits().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def _latest(self, name: str) -> tuple[dict | None, list[Part]]:
        """What the last update said about the table, and its current parts."""
        fields = F.struct("version", "run", "rows", "digest", "keys", "schema", "source")
        found = self._commits().where(F.col("name") == name).groupBy("part").agg(F.max_by(fields, "version").alias("e")).collect()
        table = next((r.e.asDict() for r in found if r.part is None), None)
        parts = [
            Part(tuple(json.loads(r.part)), r.e.version, r.e.run, r.e.rows, r.e.digest)
            for r in found
            if r.part is not None and r.e.rows
        ]
        return table, parts

    def parts(self, name: str) -> list[Part]:
        return self._latest(name)[1]

    def source(self, name: str) -> str | None:
        """What the last update of the table was made from, as it was named then."""
        table, _ = self._latest(name)
        return table and table["source"]

    def read(self, name: str, load: Callable = load_parquet, **wanted) -> DataFrame:
        """The current rows, or those of parts with the given values, as in ``read("clean", race="London", year=[2018, 2019])``.

        Only the files of these parts are listed in the plan's partition filters and read.
        """
        table, parts = self._latest(name)
        if table is None:
            raise LookupError(f"no table {name} in {self.folder}")
        schema, keys = StructType.fromJson(json.loads(table["schema"])), table["keys"]
        for key, values in wanted.items():
            at, values = keys.index(key), values if isinstance(values, (list, tuple, set)) else [values]
            parts = [p for p in parts if p.values[at] in values]
        if not parts:
            return self.spark.createDataFrame([], schema)
        runs = sorted({p.run for p in parts})
        chosen = [(F.col("run") == run) & _in_parts(keys, [p.values for p in parts if p.run == run]) for run in runs]
        return self._runs(name, runs, schema, keys, load).where(functools.reduce(operator.or_, chosen)).select(*schema.names)

    def _runs(self, name: str, runs: list[str], schema: StructType, keys: list[str], load: Callable) -> DataFrame:
        root = f"{self.folder}/tables/{name}"
        stored = StructType([f for f in schema if f.name not in keys]).add("run", "string")
        for key in keys:
            stored = stored.add(schema[key])
        return load(self.spark, [f"{root}/run={run}" for run in runs], stored, root)

    def update(self) -> Update:
        return Update(self)


def _in_parts(keys: list[str], parts: list[tuple]) -> Column:
    """Whether a row belongs to one of the parts; values that share all but the last key are tested together."""
    groups: dict[tuple, list] = {}
    for values in parts:
        groups.setdefault(values[:-1], []).append(values[-1])
    tests = []
    for first, last in groups.items():
        same = [F.col(k) == v for k, v in zip(keys, first)]
        tests.append(functools.reduce(operator.and_, [*same, F.col(keys[-1]).isin(last)]))
    return functools.reduce(operator.or_, tests)


class Update:
    """Replaces parts of one or more tables; takes effect as a whole when the ``with`` block ends without an error."""

    def __init__(self, store: TableStore):
        self.store, self.run, self.entries = store, uuid.uuid4().hex, []
        self.version = store.version() + 1

    def __enter__(self) -> Update:
        return self

    def __exit__(self, kind, *_) -> None:
        if kind is None and self.entries:
            entries = self.store.spark.createDataFrame(self.entries, ENTRY)
            entries.coalesce(1).write.mode("append").parquet(f"{self.store.folder}/commits")

    def replace(
        self, name: str, rows: DataFrame, keys: Iterable[str] = EDITION, order: Iterable[str] = ("idp",),
        covers: Iterable[tuple] | None = None, source: str | None = None,
        save: Callable = save_parquet, load: Callable = load_parquet,
    ) -> list[tuple]:
        """Store the parts that ``rows`` holds, and leave those alone that are stored alike already.

        Parts that ``rows`` lacks are dropped from the table; ``covers`` limits that
        to parts whose key values begin with one of the given tuples. ``order``
        has SQL expressions to sort a part by. ``rows`` is computed once for a new
        table and twice for a stored one. Returns the key values of the parts that
        changed or were dropped.
        """
        keys = list(keys)
        by = [*keys, *map(F.expr, order)]
        table, stored = self.store._latest(name)
        known = {p.values: p.digest for p in stored}

        def write(some: DataFrame) -> None:
            save(some.repartitionByRange(*by).sortWithinPartitions(*by), f"{self.store.folder}/tables/{name}/run={self.run}", keys)

        if known:
            found = digests(rows, keys)
            new = [values for values, (_, digest) in found.items() if known.get(values) != digest]
            if new:
                write(rows if len(new) == len(found) else rows.where(_in_parts(keys, new)))
        else:
            write(rows)
            found = digests(self.store._runs(name, [self.run], rows.schema, keys, load).select(*rows.columns), keys)
            new = list(found)
        covers = None if covers is None else set(covers)
        gone = [v for v in known if v not in found and (covers is None or any(v[:n] in covers for n in range(len(v) + 1)))]
        entry, schema = (self.version, self.run, name, keys), rows.schema.json()
        if table is None or (table["schema"], table["source"]) != (schema, source):
            self.entries.append((*entry, None, 0, None, schema, source))
        self.entries += [(*entry, json.dumps(v), *found[v], schema, source) for v in new]
        self.entries += [(*entry, json.dumps(v), 0, None, schema, source) for v in gone]
        return new + gone

    def append(self, name: str, rows: DataFrame, batch: str, order: Iterable[str] = (), **how) -> bool:
        """Add ``rows`` as the part ``batch``, in a column of that name; a batch that is stored already adds nothing."""
        if any(p.values == (batch,) for p in self.store.parts(name)):
            return False
        self.replace(name, rows.withColumn("batch", F.lit(batch)), ["batch"], order, covers=[], **how)
        return True
