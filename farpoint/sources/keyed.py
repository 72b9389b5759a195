"""The keyed result table: one row per key, replaced whole or merged by key.

Rows live in immutable data folders, each partitioned by ``key_range``: whole
ranges of 2^20 neighbouring keys unless set otherwise.  A small manifest (one
row per range naming the folder that holds it) says which folder is current for
every range.  Writing a new manifest is the only publishing step, and it becomes
visible by a single folder rename, so readers see either the old table or the new
one, never a mix.  A merge therefore rewrites only the ranges its updates touch,
which for growing ids are the last ones, and the table gains ranges as it grows.

Where the catalog offers ``MERGE INTO`` (a table format such as Delta or
Iceberg), that statement does the same job; plain Parquet has no such command.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.sources.files import exists as _exists
from farpoint.sources.files import list_names as _list_names
from farpoint.sources.files import rename as _rename

RANGE = "key_range"


def latest_per_key(updates: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One update per key: the one with the greatest ``order`` tuple.

    ``max_by`` over a struct keeps this a hash aggregation with map-side
    partial results, so a key sent millions of times is reduced on every
    partition before it is shuffled.
    """
    others = [c for c in updates.columns if c != key]
    winner = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return updates.groupBy(key).agg(winner.alias("_w")).select(key, *[F.col(f"_w.{c}").alias(c) for c in others])


class KeyedTable:
    """A Parquet table keyed by ``key`` under ``path``, with atomic publishing.

    Keys are whole numbers.  ``range_bits`` fixes the table's layout for its whole
    life: a range holds up to 2^range_bits rows, a few hundred megabytes by
    default, and each write makes one file per range.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "id", range_bits: int = 20):
        self.spark, self.path, self.key, self.range_bits = spark, path.rstrip("/"), key, range_bits

    # --- layout ---------------------------------------------------------------
    def _manifests(self) -> list[str]:
        return sorted(n for n in _list_names(self.spark, f"{self.path}/_manifest") if n.startswith("m-"))

    def current_manifest(self) -> DataFrame | None:
        names = self._manifests()
        if not names:
            return None
        return self.spark.read.parquet(f"{self.path}/_manifest/{names[-1]}")

    def _publish(self, entries: DataFrame, after: int) -> None:
        """Make ``entries`` the manifest that follows number ``after``, which the writer has read.

        Renaming onto a folder that exists puts one inside the other, so the
        place is looked at before and after: of two writers one fails.
        """
        token = f"_tmp-{uuid.uuid4().hex}"
        tmp = f"{self.path}/_manifest/{token}"
        entries.coalesce(1).write.parquet(tmp)
        final = f"{self.path}/_manifest/m-{after + 1:012d}"
        if _exists(self.spark, final) or not _rename(self.spark, tmp, final) or _exists(self.spark, f"{final}/{token}"):
            raise RuntimeError(f"could not publish {final}: another writer published first")

    def range_of(self) -> Column:
        """The number of the key's range; a shift rounds down for negative keys too."""
        return F.shiftright(F.col(self.key).cast("bigint"), self.range_bits)

    # --- reads ------------------------------------------------------------------
    def exists(self) -> bool:
        return bool(self._manifests())

    def read(self, schema=None) -> DataFrame:
        """The current content; an empty frame of ``schema`` when nothing was published yet.

        Each live data folder is scanned once, pruned to the ranges the
        manifest assigns to it.
        """
        man = self.current_manifest()
        entries = [] if man is None else [(r[RANGE], r["folder"]) for r in man.collect()]
        if not entries:
            if schema is None:
                raise FileNotFoundError(f"no rows in a keyed table at {self.path}")
            return self.spark.createDataFrame([], schema)
        return self._read_entries(entries)

    def _read_entries(self, entries: list[tuple[int, str]]) -> DataFrame:
        live: dict[str, list[int]] = {}
        for number, folder in entries:
            live.setdefault(folder, []).append(number)
        out = None
        for folder, ranges in sorted(live.items()):
            part = (self.spark.read.parquet(f"{self.path}/data/{folder}")
                    .where(F.col(RANGE).isin(sorted(ranges))).drop(RANGE))
            out = part if out is None else out.unionByName(part)
        return out

    # --- writes -----------------------------------------------------------------
    def create(self) -> None:
        """Publish an empty table unless there is one; an existing one keeps its rows."""
        if not self.exists():
            self._publish(self._entries([]), 0)

    def _entries(self, entries: list[tuple[int, str]]) -> DataFrame:
        return self.spark.createDataFrame(entries, f"{RANGE} bigint, folder string")

    def insert(self, rows: DataFrame, schema: T.StructType) -> None:
        """Store ``rows`` by key if they have exactly the columns and types of ``schema`` and no null key.

        Otherwise a ``ValueError`` says why, and the table stays as it was.  Equal
        rows are stored once; different rows with one key are refused.
        """
        have, want = dict(rows.dtypes), {f.name: f.dataType.simpleString() for f in schema}
        if have != want:
            odd = sorted(f"{n}: {have.get(n, 'absent')}" for n in have.keys() | want.keys() if have.get(n) != want.get(n))
            raise ValueError(f"columns differ from those declared: {', '.join(odd)}")
        if not rows.where(F.col(self.key).isNull()).isEmpty():
            raise ValueError(f"{self.key} is null")
        self.upsert(rows.select(*schema.names).distinct())

    def _write_folder(self, df: DataFrame) -> list[tuple[int, str]]:
        """Write the rows by range and return the manifest entries of the ranges they have.

        A null or repeated key raises an error before anything is published.
        """
        name = f"w-{uuid.uuid4().hex}"
        folder = f"{self.path}/data/{name}"
        df.withColumn(RANGE, self.range_of()).repartition(RANGE).write.partitionBy(RANGE).parquet(folder)
        written = [n.split("=", 1)[1] for n in _list_names(self.spark, folder) if n.startswith(f"{RANGE}=")]
        if written:
            self._check_keys(folder)
        return [(int(number), name) for number in written]

    def replace(self, df: DataFrame) -> None:
        """Discard every earlier row and publish ``df`` as the whole table."""
        after = len(self._manifests())
        self._publish(self._entries(self._write_folder(df)), after)

    def _check_keys(self, folder: str) -> None:
        keys = self.spark.read.parquet(folder).groupBy(self.key).count()
        bad = keys.where(F.col(self.key).isNull() | (F.col("count") > 1)).first()
        if bad is not None:
            raise ValueError(f"key {bad[self.key]!r} is null or occurs {bad['count']} times")

    def upsert(self, updates: DataFrame, order: list[str] | None = None, columns: list[str] | None = None) -> None:
        """Insert new keys and replace the whole row of known keys; other rows stay.

        With ``order``, the update with the greatest order tuple wins per key;
        when the table stores the order columns too, a stored row with a
        greater order tuple also beats the updates, so a late batch never
        overwrites a later message and replaying a batch changes nothing.
        ``columns`` (default: all update columns) are the ones stored.  Only
        the ranges the updates touch are read, merged and rewritten.
        """
        after = len(self._manifests())
        man = self.current_manifest()
        if order:
            updates = latest_per_key(updates, self.key, order)
        if columns:
            updates = updates.select(*columns)
        if man is None:
            self.replace(updates)
            return
        entries = {r[RANGE]: r["folder"] for r in man.collect()}
        if not entries:
            if not updates.isEmpty():
                self.replace(updates)
            return
        cached = updates.persist()
        touched = {r[0] for r in cached.select(self.range_of()).distinct().collect()}
        if not touched:
            cached.unpersist()
            return
        held = [(number, folder) for number, folder in entries.items() if number in touched]
        # new ranges have no rows yet, but take the stored columns
        target = self._read_entries(held or list(entries.items())[:1]).where(F.lit(bool(held)))
        updates = cached.select(*target.columns)
        if order and all(c in target.columns for c in order):
            hit = target.join(updates.select(self.key), self.key, "left_semi")
            kept = target.join(updates.select(self.key), self.key, "left_anti")
            merged = kept.unionByName(latest_per_key(hit.unionByName(updates), self.key, order))
        else:
            kept = target.join(updates.select(self.key), self.key, "left_anti")
            merged = kept.unionByName(updates)
        try:
            entries.update(self._write_folder(merged))
        finally:
            cached.unpersist()
        self._publish(self._entries(list(entries.items())), after)

    def register(self, view: str) -> DataFrame:
        """Register the current content for SQL under ``view`` and return it."""
        df = self.read()
        df.createOrReplaceTempView(view)
        return df
