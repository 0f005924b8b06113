"""Where the warehouse and the mart live, and how a new state is published.

Spark cannot ``MERGE`` or ``UPDATE`` plain Parquet, and overwriting a path that the
same plan reads destroys it. So every load writes its tables to a new folder and
publishes them last, by appending one row to a small commit table. Readers take the
latest commit, so they always see one complete state; a run that stops before its
commit leaves nothing visible, and a rerun starts again from the last commit.
One writer at a time is assumed.

Layout under a warehouse root::

    commits/                 (seq, run, load_dttm, committed_at), appended on publish
    runs/<run>/staged        the conformed order records of that load, repeats included
    runs/<run>/d_craftsman, d_product, d_customer   the buckets of them this load changed
    runs/<run>/buckets       which run folder holds each bucket of the dimensions
    runs/<run>/f_order       the months this load touched, partitioned by order_month
    runs/<run>/fact_months   (order_month, run): which run folder holds each month of the
                             fact as of this load, so a load writes only its own months
    runs/<run>/rejects       records kept out of the warehouse, with a reason
    expired/                 (seq), appended when a state's own files are about to go

Layout under a mart root::

    generations/                        (generation, created_at); a reset appends one
    <generation>/load_log               (id, load_dttm), the refresh watermarks
    <generation>/commits                (log_id, version, committed_at)
    <generation>/versions/<version>/mart      the buckets of the mart this refresh changed
    <generation>/versions/<version>/buckets   which version holds each bucket of the mart

A refresh that changes nothing commits the version it found. A mart version is written first, then its commit row, then its load-log row. The
current mart is the version committed for the latest load-log id.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martloom.functions import FLOOR_TS, ts_literal
from martloom.schemas import CRAFTSMAN, CUSTOMER, DIMENSIONS, F_ORDER, FACT_PARTITION, LOAD_LOG, MART, PRODUCT, DimensionSpec
from martloom.sources.buckets import BUCKET_MAP, ROWS_PER_BUCKET, Buckets, bucket_maps, bucket_of, fitting, read_buckets, replace_buckets

WAREHOUSE_COMMITS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("load_dttm", T.TimestampNTZType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)
MART_COMMITS = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)
FACT_MONTHS = T.StructType(
    [T.StructField("order_month", T.StringType()), T.StructField("run", T.StringType())]
)
GENERATIONS = T.StructType(
    [T.StructField("generation", T.StringType()), T.StructField("created_at", T.TimestampNTZType())]
)


EXPIRED = T.StructType([T.StructField("seq", T.LongType())])


def _join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at path with a declared schema, or an empty one before it exists."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _append_row(spark: SparkSession, path: str, schema: T.StructType, row: tuple) -> None:
    """Append one row; the file becomes visible only when its write job commits."""
    cols = []
    for field, value in zip(schema.fields, row):
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(ts_literal(value).alias(field.name))
        else:
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    spark.range(1).select(*cols).coalesce(1).write.mode("append").parquet(path)


def delete_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders in any storage Spark reaches; those that don't exist are skipped."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(conf).delete(place, True)


@dataclass
class WarehouseState:
    """The three dimensions and the order fact, as one published state."""

    d_craftsman: DataFrame
    d_product: DataFrame
    d_customer: DataFrame
    f_order: DataFrame

    def dimension(self, table: str) -> DataFrame:
        return getattr(self, table)

    def register_views(self, prefix: str = "") -> None:
        """Expose the four tables to ``spark.sql`` as temp views, such as d_customer."""
        for name in ("d_craftsman", "d_product", "d_customer", "f_order"):
            getattr(self, name).createOrReplaceTempView(f"{prefix}{name}")


def empty_warehouse(spark: SparkSession) -> WarehouseState:
    return WarehouseState(
        d_craftsman=spark.createDataFrame([], CRAFTSMAN.schema),
        d_product=spark.createDataFrame([], PRODUCT.schema),
        d_customer=spark.createDataFrame([], CUSTOMER.schema),
        f_order=spark.createDataFrame([], F_ORDER),
    )


@dataclass(frozen=True)
class WarehouseCommit:
    seq: int
    run: str
    load_dttm: dt.datetime


class WarehouseStore:
    """Versioned warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_bucket = rows_per_bucket
        self._latest: WarehouseCommit | None = None
        self._known = False
        self._made: set[str] = set()

    @property
    def commits_path(self) -> str:
        return _join(self.root, "commits")

    @property
    def expired_path(self) -> str:
        return _join(self.root, "expired")

    def run_path(self, run: str, table: str) -> str:
        return _join(self.root, "runs", run, table)

    def new_run(self) -> str:
        run = uuid.uuid4().hex
        self._made.add(run)
        return run

    def states(self) -> list[WarehouseCommit]:
        """The published states that have not expired, oldest first (one row each is collected)."""
        commits = read_or_empty(self.spark, self.commits_path, WAREHOUSE_COMMITS)
        gone = read_or_empty(self.spark, self.expired_path, EXPIRED)
        rows = commits.join(gone, "seq", "left_anti").orderBy("seq").collect()
        return [WarehouseCommit(r.seq, r.run, r.load_dttm) for r in rows]

    def _held(self, run: str) -> set[tuple[str, str]]:
        """(run, folder) of every bucket and month that makes up the state of run."""
        held = {(holder, f"f_order/{FACT_PARTITION}={month}") for month, holder in self.fact_months(run).items()}
        for table, buckets in self.dimension_buckets(run).items():
            held |= {(holder, f"{table}/bucket={bucket}") for bucket, holder in buckets.holders.items()}
        return held

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest keep states and delete the files that only those used.

        The expiry is recorded first, so that no reader starts on a state that is about to
        go. Buckets and months that a kept state still reads stay where they are. Only
        runs written through this store object are deleted; the folders of older runs are
        returned, for the storage's own clean-up. Kept states and all ids stay as they are.
        """
        if keep < 1:
            raise ValueError("at least one state must be kept")
        states = self.states()
        old, kept = states[:-keep], states[-keep:]
        used = set().union(*(self._held(s.run) for s in kept))
        # an old state may be the last to read folders of states that expired before it
        unused = [self.run_path(*place) for place in sorted(set().union(*(self._held(s.run) for s in old)) - used)]
        for state in old:
            unused += [self.run_path(state.run, table) for table in ("staged", "rejects", "id_map", "buckets", "fact_months")]
        for state in old:
            _append_row(self.spark, self.expired_path, EXPIRED, (state.seq,))
        made = {self.run_path(run, "") for run in self._made}
        mine = [path for path in unused if path[: path.index("/", len(self.root) + len("/runs/")) + 1] in made]
        delete_folders(self.spark, mine)
        return sorted(set(unused) - set(mine))

    def latest(self) -> WarehouseCommit | None:
        """The latest commit; a store object remembers its own commits (one writer)."""
        if self._known:
            return self._latest
        row = (
            read_or_empty(self.spark, self.commits_path, WAREHOUSE_COMMITS)
            .orderBy(F.col("seq").desc(), F.col("committed_at").desc())
            .select("seq", "run", "load_dttm")
            .first()
        )
        self._latest = WarehouseCommit(row.seq, row.run, row.load_dttm) if row else None
        self._known = True
        return self._latest

    def read_run(self, run: str) -> WarehouseState:
        maps = self.dimension_buckets(run)
        dims = {spec.table: self.read_dimension(spec, maps.get(spec.table, Buckets())) for spec in DIMENSIONS}
        return WarehouseState(**dims, f_order=self.read_fact(run))

    def dimension_buckets(self, run: str | None) -> dict[str, Buckets]:
        """The bucket maps of the dimensions as of run (a few rows for each, however large they are)."""
        if run is None:
            return {}
        return bucket_maps(read_or_empty(self.spark, self.run_path(run, "buckets"), BUCKET_MAP).collect())

    def read_dimension(self, spec: DimensionSpec, buckets: Buckets) -> DataFrame:
        paths = [f"{self.run_path(run, spec.table)}/bucket={b}" for b, run in sorted(buckets.holders.items())]
        return read_buckets(self.spark, spec.schema, paths)

    def write_dimension(self, run: str, spec: DimensionSpec, current: Buckets, changes: DataFrame) -> Buckets:
        """Write the buckets that hold changes (whole rows with ids) and return the new map."""
        most = F.max(spec.id_col).alias("rows")
        if not current.count:
            rows = changes.agg(most).first().rows
            if rows is None:
                return current
            changed, count = [], fitting(current, rows, self.rows_per_bucket)
        else:
            found = changes.groupBy(bucket_of(spec.key_cols, current.count).alias("bucket")).agg(most).collect()
            if not found:
                return current
            changed, count = [r.bucket for r in found], fitting(current, max(r.rows for r in found), self.rows_per_bucket)
        return replace_buckets(
            self.spark, current, changed, count, run, lambda holder: self.run_path(holder, spec.table), spec.schema, spec.key_cols,
            lambda old: old.join(changes.select(spec.id_col), spec.id_col, "left_anti").unionByName(changes),
        )

    def replace_in_dimension(self, run: str, spec: DimensionSpec, current: Buckets, rows: DataFrame) -> Buckets:
        """Put rows in the place of those with the same ids, whose keys may be others, and return the new map.

        Only the buckets that lose or gain a row are written.
        """
        ids = rows.select(spec.id_col)
        bucket = bucket_of(spec.key_cols, current.count).alias("bucket")
        places = self.read_dimension(spec, current).join(ids, spec.id_col, "left_semi").select(bucket).union(rows.select(bucket))
        return replace_buckets(
            self.spark, current, [r.bucket for r in places.distinct().collect()], current.count, run,
            lambda holder: self.run_path(holder, spec.table), spec.schema, spec.key_cols,
            lambda old: old.join(ids, spec.id_col, "left_anti").unionByName(rows),
        )

    def remove_from_dimension(self, run: str, spec: DimensionSpec, current: Buckets, gone: DataFrame) -> Buckets:
        """Write the buckets that hold rows with the ids in gone, without these rows, and return the new map."""
        rows = self.read_dimension(spec, current).join(gone, spec.id_col, "left_semi")
        changed = [r[0] for r in rows.select(bucket_of(spec.key_cols, current.count)).distinct().collect()]
        if not changed:
            return current
        return replace_buckets(
            self.spark, current, changed, current.count, run, lambda holder: self.run_path(holder, spec.table), spec.schema,
            spec.key_cols, lambda old: old.join(gone, spec.id_col, "left_anti"),
        )

    def write_dimension_buckets(self, run: str, maps: dict[str, Buckets]) -> None:
        rows = [row for table, buckets in sorted(maps.items()) for row in buckets.rows(table)]
        self.spark.createDataFrame(rows, BUCKET_MAP).coalesce(1).write.mode("errorifexists").parquet(self.run_path(run, "buckets"))

    def fact_months(self, run: str | None) -> dict[str, str]:
        """Month -> run folder holding that month of the fact as of run (bounded by the calendar)."""
        if run is None:
            return {}
        rows = read_or_empty(self.spark, self.run_path(run, "fact_months"), FACT_MONTHS).collect()
        return {r.order_month: r.run for r in rows}

    def read_fact(self, run: str) -> DataFrame:
        """The fact as of run: each month read from the run folder that last wrote it."""
        by_run: dict[str, list[str]] = {}
        for month, holder in sorted(self.fact_months(run).items()):
            by_run.setdefault(holder, []).append(month)
        if not by_run:
            return self.spark.createDataFrame([], F_ORDER)
        parts = [
            self.spark.read.schema(F_ORDER)
            .parquet(self.run_path(holder, "f_order"))
            .where(F.col(FACT_PARTITION).isin(months))
            for holder, months in sorted(by_run.items())
        ]
        return reduce(DataFrame.unionByName, parts)

    def write_fact(self, run: str, months_df: DataFrame, months: list[str], by_month: bool = False) -> None:
        """Write the touched months of the fact and the month map of this run.

        With by_month, months_df already has each month's rows in few partitions.
        Months of the batch point to this run; every other month keeps pointing at the
        run that last wrote it, so its files are neither copied nor rewritten.
        """
        previous = self.latest()
        mapping = self.fact_months(previous.run if previous else None)
        if months:
            if not by_month:
                # AQE coalesces small months into one task and splits large ones, so each
                # month is written as a few files of the advisory size, not one per task
                months_df = months_df.hint("rebalance", FACT_PARTITION)
            self.write_table(run, "f_order", months_df, None, read_back=False)
            mapping.update({m: run for m in months})
        rows = sorted(mapping.items())
        self.spark.createDataFrame(rows, FACT_MONTHS).coalesce(1).write.mode("errorifexists").parquet(
            self.run_path(run, "fact_months")
        )

    def read(self) -> WarehouseState:
        """The latest published state, or an empty warehouse."""
        commit = self.latest()
        return self.read_run(commit.run) if commit else empty_warehouse(self.spark)

    def write_table(
        self, run: str, name: str, df: DataFrame, schema: T.StructType | None, read_back: bool = True
    ) -> DataFrame | None:
        """Write one table of an unpublished run and return it read back from storage.

        Reading back cuts the lineage: later steps start from the written files.
        """
        path = self.run_path(run, name)
        writer = df.write.mode("errorifexists")
        if name == "f_order":
            writer = writer.partitionBy(FACT_PARTITION)
        if name in ("staged", "rejects"):
            writer = writer.option("compression", "zstd")  # wide text, and the largest tables of a load
        writer.parquet(path)
        if not read_back:
            return None
        reader = self.spark.read
        return (reader.schema(schema) if schema is not None else reader).parquet(path)

    def publish(self, run: str, load_ts: dt.datetime) -> WarehouseCommit:
        latest = self.latest()
        seq = latest.seq + 1 if latest else 1
        _append_row(self.spark, self.commits_path, WAREHOUSE_COMMITS, (seq, run, load_ts, _now()))
        self._latest, self._known = WarehouseCommit(seq, run, load_ts), True
        return self._latest


#: A customer's months lie in one bucket, since a refresh replaces them together.
MART_BUCKET = ("customer_id",)


class MartStore:
    """The report mart and its load log, versioned under one root folder."""

    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_bucket = rows_per_bucket
        self._generation: str | None = None
        self._log: list[tuple[int, dt.datetime]] | None = None
        self._current: str | None = None
        self._made: set[str] = set()

    @property
    def generations_path(self) -> str:
        return _join(self.root, "generations")

    def generation(self) -> str | None:
        """The current generation; a store object remembers its own resets (one writer)."""
        if self._generation is not None:
            return self._generation
        row = (
            read_or_empty(self.spark, self.generations_path, GENERATIONS)
            .orderBy(F.col("created_at").desc(), F.col("generation").desc())
            .first()
        )
        self._generation = row.generation if row else None
        return self._generation

    def _gen_path(self, *parts: str) -> str:
        gen = self.generation()
        if gen is None:
            gen = self.reset()
        return _join(self.root, gen, *parts)

    def reset(self) -> str:
        """Empty the mart and its load log together, in one append."""
        gen = "gen-" + uuid.uuid4().hex
        _append_row(self.spark, self.generations_path, GENERATIONS, (gen, _now()))
        self._generation, self._log, self._current = gen, [], None
        return gen

    def load_log(self) -> DataFrame:
        gen = self.generation()
        if gen is None:
            return self.spark.createDataFrame([], LOAD_LOG)
        return read_or_empty(self.spark, _join(self.root, gen, "load_log"), LOAD_LOG)

    def _log_rows(self) -> list[tuple[int, dt.datetime]]:
        if self._log is None:
            self._log = [(int(r.id), r.load_dttm) for r in self.load_log().orderBy("id").collect()]
        return self._log

    def latest_log(self) -> tuple[int, dt.datetime] | None:
        rows = self._log_rows()
        return rows[-1] if rows else None

    def watermark(self) -> dt.datetime:
        """The greatest recorded load time, or the floor before the first refresh."""
        times = [t for _, t in self._log_rows() if t is not None]
        return max(times) if times else FLOOR_TS

    def states(self) -> list[tuple[int, dt.datetime, str]]:
        """(log id, watermark, version) of every recorded refresh that has not expired, oldest first."""
        if self.generation() is None:
            return []
        commits = read_or_empty(self.spark, self._gen_path("commits"), MART_COMMITS)
        latest = commits.groupBy("log_id").agg(F.max_by("version", F.struct("committed_at", "version")).alias("version"))
        gone = read_or_empty(self.spark, self._gen_path("expired"), EXPIRED)
        rows = latest.join(gone, F.col("log_id") == gone.seq, "left_anti").join(self.load_log(), F.col("log_id") == F.col("id"))
        return [(r.log_id, r.load_dttm, r.version) for r in rows.orderBy("log_id").collect()]

    def expire(self, keep: int) -> list[str]:
        """Expire the mart of all but the latest keep refreshes, as ``WarehouseStore.expire`` does; the load log stays whole."""
        if keep < 1:
            raise ValueError("at least one state must be kept")
        states = self.states()
        old, kept = states[:-keep], {version for _, _, version in states[-keep:]}
        used = {(holder, bucket) for version in kept for bucket, holder in self.buckets(version).holders.items()}
        gone = sorted({version for _, _, version in old} - kept)
        held = {(holder, bucket) for version in gone for bucket, holder in self.buckets(version).holders.items()}
        unused = [(holder, f"{self._mart_path(holder)}/bucket={bucket}") for holder, bucket in sorted(held - used)]
        unused += [(version, self._gen_path("versions", version, "buckets")) for version in gone]
        for log_id, _, _ in old:
            _append_row(self.spark, self._gen_path("expired"), EXPIRED, (log_id,))
        delete_folders(self.spark, [path for version, path in unused if version in self._made])
        return [path for version, path in unused if version not in self._made]

    def current_version(self) -> str | None:
        """The version committed for the latest recorded refresh; None before the first."""
        latest = self.latest_log()
        if latest is None:
            return None
        if self._current is None:
            commits = read_or_empty(self.spark, self._gen_path("commits"), MART_COMMITS)
            row = (
                commits.where(F.col("log_id") == latest[0])
                .orderBy(F.col("committed_at").desc(), F.col("version").desc())
                .first()
            )
            if row is None:
                raise RuntimeError(f"load log id {latest[0]} has no committed mart version")
            self._current = row.version
        return self._current

    def read(self) -> DataFrame:
        """The mart as of the latest recorded refresh, or an empty mart."""
        version = self.current_version()
        return self.spark.createDataFrame([], MART) if version is None else self.version(version)

    def _mart_path(self, version: str) -> str:
        return self._gen_path("versions", version, "mart")

    def buckets(self, version: str | None) -> Buckets:
        if version is None:
            return Buckets()
        rows = read_or_empty(self.spark, self._gen_path("versions", version, "buckets"), BUCKET_MAP).collect()
        return bucket_maps(rows).get("mart", Buckets())

    def version(self, version: str) -> DataFrame:
        paths = [f"{self._mart_path(holder)}/bucket={b}" for b, holder in sorted(self.buckets(version).holders.items())]
        return read_buckets(self.spark, MART, paths)

    def write_version(self, rows: DataFrame, touched: DataFrame) -> str:
        """Write the buckets that a refresh changes; they stay invisible until ``record`` commits the version.

        rows holds all mart rows of the touched customers as they should be, and with
        ``gone`` set those to delete; ``changed`` marks rows that differ from the current
        mart. Without any, nothing is written and the current version is returned.
        """
        current_version = self.current_version()
        current = self.buckets(current_version)
        places = F.lit(0) if not current.count else bucket_of(MART_BUCKET, current.count)
        found = rows.where("changed").groupBy(places.alias("bucket")).agg(F.max("id").alias("rows")).collect()
        if not found and current_version is not None:
            return current_version
        changed = [r.bucket for r in found]
        count = fitting(current, max((r.rows for r in found), default=0), self.rows_per_bucket)
        version = uuid.uuid4().hex
        self._made.add(version)
        stays = rows.where("not gone").select(*MART.fieldNames())
        if count == current.count:
            stays = stays.where(places.isin(changed))
        buckets = replace_buckets(
            self.spark, current, changed, count, version, self._mart_path, MART, MART_BUCKET,
            lambda old: old.join(touched, "customer_id", "left_anti").unionByName(stays),
        )
        self.spark.createDataFrame(buckets.rows("mart"), BUCKET_MAP).coalesce(1).write.mode("errorifexists").parquet(
            self._gen_path("versions", version, "buckets")
        )
        return version

    def record(self, version: str, watermark: dt.datetime) -> int:
        """Commit a written version and append its watermark to the load log, in that order."""
        latest = self.latest_log()
        log_id = latest[0] + 1 if latest else 1
        _append_row(self.spark, self._gen_path("commits"), MART_COMMITS, (log_id, version, _now()))
        _append_row(self.spark, self._gen_path("load_log"), LOAD_LOG, (log_id, watermark))
        self._log = self._log_rows() + [(log_id, watermark)]
        self._current = version
        return log_id
