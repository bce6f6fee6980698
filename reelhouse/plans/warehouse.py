"""The movie warehouse: create, stage, validate, merge, check and publish.

Layout under the warehouse ``root`` (any Hadoop URI)::

    tables/<table>/<version>/   one Parquet folder per written version
    staging/<run>/<table>/      staged inputs of one run, removed after it
    commits/<seq>.json          one file per publish: table -> version folder

A table's published version is the one named by the newest commit file, and
the catalog table ``<namespace>.<table>`` points at it. The ratings fact is
stored in hash buckets, and a version of it may take some buckets from one
folder and some from another. A refresh writes every
merged table to a new version folder, checks it, and only then writes one
commit file naming all six; :meth:`Warehouse.table` follows that file, so it
shows all tables of one run or of the previous one, even when a run stopped
while it repointed the catalog. Of two overlapping runs the second to publish
fails. Because a version is never overwritten, a table can be read while its
next version is written from it. A run that stops part-way leaves only
unreferenced folders behind (see :meth:`Warehouse.unused_folders`), so a
restart simply runs again.

Scale notes. A refresh rewrites each table that its batch changes, and keeps
the version of the others. The dimensions are small. Of the ratings fact only
the buckets that hold a changed or new pair are read and written again; the
commit file says which folder holds which bucket. New pairs are numbered with
the partition-parallel :func:`reelhouse.operators.merge.number_in_key_order`,
from the highest id ever issued, which the commit file keeps.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import merge as M
from reelhouse.operators.constraints import ConstraintViolation, cast_and_pad, constraint_report
from reelhouse.operators.quality import quality_gate
from reelhouse.plans import staging
from reelhouse.schemas import TABLES_BY_NAME, WAREHOUSE_TABLES, TableSpec
from reelhouse.session import checkpoint_root, new_work_dir
from reelhouse.sources.exports import read_export_table
from reelhouse.sources.filesystem import FileSystem

TABLE_NAMES = tuple(t.name for t in WAREHOUSE_TABLES)
# Where a table's rows are: one folder, or folders with the buckets that count in each.
Version = str | dict[str, list[int]]


def _run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:10]}"


class StaleCommit(RuntimeError):
    """Another run published since this one started; nothing of this run was published."""


class Warehouse:
    """A versioned Parquet warehouse registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "movies", fact_buckets: int = 64):
        """``fact_buckets`` fixes how many hash buckets of (user_id, movie_id)
        the ratings fact is stored in; size it so a bucket holds a few hundred
        MB (about 4,000 for 1 TB of ratings). It is part of the table's
        layout, so changing it means rewriting the fact once."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.fs = FileSystem(spark)
        # A stored fact keeps the buckets it was written with, whatever this object asks for.
        self.fact_buckets = self.latest_commit().get("fact_buckets", fact_buckets)
        self._made: set[str] = set()  # folders this object created in this process

    def _bucketed(self, spec: TableSpec) -> bool:
        """The ratings fact is bucketed on its natural key, so merging a batch
        into it shuffles only the batch: the published side is read bucket by
        bucket, already partitioned on the join key."""
        return spec.merge == "surrogate"

    # ------------------------------------------------------------------ paths and commits
    def _q(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def _commit_dir(self) -> str:
        return f"{self.root}/commits"

    def latest_commit(self) -> dict:
        """The newest commit: ``{"seq": n, "run": id, "tables": {name: version}, "highest_id": n}``."""
        names = [n for n in self.fs.list_names(self._commit_dir()) if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return {"seq": 0, "run": None, "tables": {}, "highest_id": 0}
        return self.read_commit(int(max(names).removesuffix(".json")))

    def read_commit(self, seq: int) -> dict:
        """The commit with this number."""
        return json.loads(self.fs.read_text(f"{self._commit_dir()}/{seq:012d}.json"))

    def _commit(self, tables: Mapping[str, Version], run: str, base: Mapping, highest_id: int) -> dict:
        record = {
            "seq": base["seq"] + 1, "run": run, "tables": dict(tables), "fact_buckets": self.fact_buckets, "highest_id": highest_id,
        }
        path = f"{self._commit_dir()}/{record['seq']:012d}.json"
        self.fs.mkdirs(self._commit_dir())
        if not self.fs.write_new_text(path, json.dumps(record, sort_keys=True)):
            raise StaleCommit(f"another run published {path} since {run} started")
        return record

    # ------------------------------------------------------------------ catalog
    def create(self) -> None:
        """Create the namespace and the six tables when missing; keep existing data.

        Tables are (re)pointed at the versions named by the newest commit, so a
        fresh session, or one left half-switched by a stopped run, always
        starts from the last complete publish.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION '{self.root}/namespace'")
        commit = self.latest_commit()
        self.fact_buckets = commit.get("fact_buckets", self.fact_buckets)
        published = commit["tables"]
        for spec in WAREHOUSE_TABLES:
            location = published.get(spec.name) or self._empty_version(spec)
            self._point(spec, location)

    def _empty_path(self, spec: TableSpec) -> str:
        return f"{self.root}/tables/{spec.name}/empty"

    def _empty_version(self, spec: TableSpec) -> str:
        """An empty folder: the catalog declares the schema, so no file is needed."""
        path = self._empty_path(spec)
        if not self.fs.exists(path):
            self.fs.mkdirs(path)
            self._made.add(path)
        return path

    def _write(self, spec: TableSpec, df: DataFrame, path: str, run: str) -> None:
        if self._bucketed(spec):
            scratch = f"write_{spec.name}_{run.replace('-', '_')}"
            (
                df.write.bucketBy(self.fact_buckets, *spec.key)
                .sortBy(*spec.key)
                .format("parquet")
                .option("path", path)
                .mode("errorifexists")
                .saveAsTable(f"{self.namespace}.{scratch}")
            )
            self.spark.sql(f"DROP TABLE IF EXISTS {self._q(scratch)}")
        else:
            df.write.mode("errorifexists").parquet(path)

    def _drop(self, name: str) -> None:
        """Take a table or view out of the catalog; files stay."""
        kind = "VIEW" if self._entry(name).get("Type") == "VIEW" else "TABLE"
        self.spark.sql(f"DROP {kind} IF EXISTS {self._q(name)}")

    def _point(self, spec: TableSpec, location: Version) -> None:
        current = self._entry(spec.name)
        if current and (isinstance(location, dict) or current["Type"] == "VIEW"):
            self._drop(spec.name)
            current = {}
        if isinstance(location, dict):
            columns, bucket = ", ".join(spec.columns), f"pmod(hash({', '.join(spec.key)}), {self.fact_buckets})"
            parts = [
                f"SELECT {columns} FROM parquet.`{folder}` WHERE {bucket} IN ({', '.join(map(str, numbers))})"
                for folder, numbers in location.items()
            ]
            self.spark.sql(f"CREATE VIEW {self._q(spec.name)} AS {' UNION ALL '.join(parts)}")
            return
        if current and self._bucketed(spec) and current["Num Buckets"] != str(self.fact_buckets):
            self.spark.sql(f"DROP TABLE {self._q(spec.name)}")  # the files stay
            current = {}
        if current:
            if not _same_path(current["Location"], location):
                self.spark.sql(f"ALTER TABLE {self._q(spec.name)} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(f"{self.namespace}.{spec.name}")
        else:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
            layout = ""
            if self._bucketed(spec):
                keys = ", ".join(f"`{k}`" for k in spec.key)
                layout = f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.fact_buckets} BUCKETS"
            self.spark.sql(f"CREATE TABLE {self._q(spec.name)} ({cols}) USING parquet{layout} LOCATION '{location}'")

    def _entry(self, name: str) -> dict[str, str]:
        """The catalog's description of a table, such as its ``Location``; empty when it is missing."""
        if not self.spark.catalog.tableExists(f"{self.namespace}.{name}"):
            return {}
        return {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._q(name)}").collect()}

    def table(self, name: str, commit: Mapping | None = None) -> DataFrame:
        """The published rows of a table, as the newest commit names them.

        To read several tables of one publish while others may publish, take
        :meth:`latest_commit` once and pass it to each call. The catalog table
        is used where it points at the version wanted, since it knows the
        buckets; otherwise the version's folder is read.
        """
        version = (commit or self.latest_commit())["tables"].get(name)
        if version is None or isinstance(version, str) and _same_path(self._entry(name).get("Location", ""), version):
            return self.spark.table(f"{self.namespace}.{name}")
        return self._read(name, version)

    def _read(self, name: str, version: Version, buckets: Sequence[int] | None = None) -> DataFrame:
        """The rows of a version, read from its files; ``buckets`` restricts them to the files of some buckets."""
        reader = self.spark.read.schema(TABLES_BY_NAME[name].schema)
        if isinstance(version, str) and buckets is None:
            return reader.parquet(version)
        held = {version: range(self.fact_buckets)} if isinstance(version, str) else version
        files = []
        for folder, numbers in held.items():
            wanted = set(numbers) if buckets is None else set(numbers) & set(buckets)
            for file in self.fs.list_names(folder) if wanted else []:
                number = re.search(r"_([0-9]+)\.c[0-9]+", file)
                if number and int(number[1]) in wanted:
                    files.append(f"{folder}/{file}")
        return reader.parquet(*files) if files else self.spark.createDataFrame([], TABLES_BY_NAME[name].schema)

    def list_tables(self) -> list[str]:
        if not self.spark.catalog.databaseExists(self.namespace):
            return []
        return sorted(t.name for t in self.spark.catalog.listTables(self.namespace))

    # ------------------------------------------------------------------ writing versions
    def write_version(self, name: str, df: DataFrame, run: str) -> str:
        """Write a complete new version of a table; it stays invisible until published.

        The ratings fact is written with the bucketed writer (one file per
        bucket and task) through a short-lived catalog entry that is dropped
        right after; dropping it keeps the files.
        """
        path = f"{self.root}/tables/{name}/{run}"
        self._write(TABLES_BY_NAME[name], df, path, run)
        self._made.add(path)
        return path

    def publish(self, versions: Mapping[str, Version], run: str, base: Mapping) -> dict:
        """Switch the given tables to new versions in one commit.

        ``base`` is the commit the versions were made from; when a newer one
        exists, :class:`StaleCommit` is raised and nothing changes.

        The commit file is the switch: it names every table, so tables
        published together (genre and its bridge) change together. The
        catalog is repointed afterwards, genre before the bridge.
        """
        tables = {name: base["tables"].get(name) or self._empty_version(TABLES_BY_NAME[name]) for name in TABLE_NAMES}
        tables.update(versions)
        record = self._commit(tables, run, base, self._highest_id(tables["ratings"], base))
        for spec in WAREHOUSE_TABLES:
            self._point(spec, tables[spec.name])
        return record

    def _highest_id(self, version: Version, base: Mapping) -> int:
        """The highest rating id issued so far; only folders that ``base`` does not name are read."""
        known = _folders(base["tables"].get("ratings", {})) if "highest_id" in base else set()
        fresh = sorted(_folders(version) - known)
        if not fresh:
            return base.get("highest_id", 0)
        spec = TABLES_BY_NAME["ratings"]
        highest = self.spark.read.schema(spec.schema).parquet(*fresh).agg(F.max(spec.surrogate)).first()[0]
        return max(base.get("highest_id", 0), highest or 0)

    def restore(self, seq: int) -> dict:
        """Publish the tables of an earlier commit again, all six in one switch.

        Rows and ids are those of that commit, and new ids follow its highest
        one, as if no later run had taken place. The versions in between stay
        stored. A stopped restore can be started again.
        """
        base, earlier = self.latest_commit(), self.read_commit(seq)
        self.fact_buckets = earlier["fact_buckets"]
        record = self._commit(earlier["tables"], f"restore-{seq}-{_run_id()}", base, earlier["highest_id"])
        self.create()
        return record

    # ------------------------------------------------------------------ staging
    def _stage_dir(self, run: str) -> str:
        return f"{self.root}/staging/{run}"

    def write_staging(self, name: str, df: DataFrame, run: str) -> DataFrame:
        """Write a staged table fresh for this run and register it as ``stage_<name>``."""
        path = f"{self._stage_dir(run)}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self._made.add(self._stage_dir(run))
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        self.spark.sql(f"DROP TABLE IF EXISTS {self._q('stage_' + name)}")
        self.spark.sql(f"CREATE TABLE {self._q('stage_' + name)} ({cols}) USING parquet LOCATION '{path}'")
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_staging(self, run: str | None = None) -> list[str]:
        """Drop every table that a refresh makes for its own use, those of stopped
        runs included, and remove the staging data this object wrote."""
        dropped = []
        for name in self.list_tables():
            if name.startswith(("stage_", "write_")):
                self._drop(name)
                dropped.append(name)
        for path in sorted(self._made):
            if "/staging/" in path and (run is None or path == self._stage_dir(run)) and self.fs.exists(path):
                self.fs.delete(path)
                self._made.discard(path)
        return dropped

    def drop_all(self) -> list[str]:
        """Drop every table in the namespace, keeping the namespace.

        Stored data that this object wrote in this process is removed, and
        :meth:`unused_folders` names the rest. An empty commit is recorded, so a
        later ``create`` starts from empty tables.
        """
        names, base = self.list_tables(), self.latest_commit()
        for name in names:
            self._drop(name)
        if names:
            self._commit({}, f"drop-{_run_id()}", base, 0)
        for path in sorted(self._made, key=len, reverse=True):
            if self.fs.exists(path):
                self.fs.delete(path)
            self._made.discard(path)
        return names

    def unused_folders(self) -> list[str]:
        """Folders that the newest commit does not name: staged data of stopped
        runs and versions never published or since replaced.

        Nothing is removed here. Once no refresh runs and no reader is left on
        an older version, an administrator can delete them.
        """
        used = set().union(*map(_folders, self.latest_commit()["tables"].values()))
        found = [f"{self.root}/staging/{run}" for run in self.fs.list_names(f"{self.root}/staging")]
        for name in TABLE_NAMES:
            found += [f"{self.root}/tables/{name}/{v}" for v in self.fs.list_names(f"{self.root}/tables/{name}") if v != "empty"]
        return [path for path in found if path not in used]

    # ------------------------------------------------------------------ refresh
    def stage_inputs(self, ratings: DataFrame, metadata: DataFrame, price_index: DataFrame) -> dict[str, DataFrame]:
        """Build the six staged tables, collecting every broken rule before failing.

        All rules are checked before anything is written. The ratings fact has
        its ids checked in the export and is unique by its aggregation, so only
        the small tables are read for their keys and lengths. The metadata is
        parsed once and stored for the four tables that come from it.
        """
        checkpoint_root(self.spark)
        metadata = staging.typed_metadata(metadata).checkpoint()
        builders: dict[str, Callable[[], DataFrame]] = {
            "ratings": lambda: staging.ratings_fact(ratings),
            "movies": lambda: staging.movie_dimension(metadata, check_lengths=False),
            "genre": lambda: staging.genre_dimension(metadata),
            "movie_genre": lambda: staging.movie_genre_bridge(metadata),
            "date": lambda: staging.date_dimension(metadata),
            "cpi": lambda: staging.price_index_series(price_index),
        }
        staged, broken = {}, []
        for name, build in builders.items():
            try:
                staged[name] = cast_and_pad(build(), TABLES_BY_NAME[name])
            except ConstraintViolation as e:
                broken.extend(e.rules)
        broken.extend(self.validate_all({name: df for name, df in staged.items() if name != "ratings"}))
        if broken:
            raise ConstraintViolation(broken)
        return staged

    def validate(self, name: str, df: DataFrame) -> list[str]:
        """Broken rules of one staged table: lengths, required columns, key."""
        return self.validate_all({name: df})

    def validate_all(self, staged: Mapping[str, DataFrame]) -> list[str]:
        """Broken rules of several staged tables, checked together in one job."""
        reports = [constraint_report(df, TABLES_BY_NAME[name]) for name, df in staged.items()]
        if not reports:
            return []
        union = reports[0]
        for r in reports[1:]:
            union = union.unionByName(r)
        return [
            f"{r['table_name']}.{r['rule']} observed {r['observed']}, allowed {r['allowed']}"
            for r in union.filter(~F.col("passed")).collect()
        ]

    def changes(self, name: str, stage: DataFrame, base: Mapping) -> bool:
        """Whether merging a staged batch would change the table that ``base`` names; for all tables but ratings."""
        if name not in base["tables"]:
            return True
        spec = TABLES_BY_NAME[name]
        if spec.merge == "insert_only":
            columns = ()
        else:
            columns = [c for c in spec.columns if c not in spec.key]
        return not M.changed_rows(self.table(name, base), stage, spec.key, columns).isEmpty()

    def merge_table(self, name: str, stage: DataFrame, base: Mapping) -> DataFrame:
        """The next state of the table that ``base`` names after merging a staged batch."""
        spec = TABLES_BY_NAME[name]
        target = self.table(name, base).select(*spec.columns)
        stage = stage.select(*spec.staged_columns)
        if spec.merge == "surrogate" and base["tables"].get(name) in (None, self._empty_path(spec)):
            # Nothing to compare a first load with, so it is only numbered.
            first = M.number_in_key_order(stage, spec.key, spec.surrogate, base.get("highest_id", 0), carry=spec.update_columns)
            return first.select(*spec.columns).repartition(self.fact_buckets, *spec.key)
        if spec.merge == "surrogate":
            return self._merge_ratings(target, stage, base)
        if spec.merge == "insert_only":
            return M.insert_if_absent(target, stage, spec.key)
        return M.upsert(target, stage, spec.key)

    def _merge_ratings(self, target: DataFrame, stage: DataFrame, base: Mapping) -> DataFrame:
        spec = TABLES_BY_NAME["ratings"]
        return M.upsert_keep_surrogate(
            target, stage, spec.key, spec.surrogate, spec.update_columns,
            inserted_partitions=self.fact_buckets, highest_id=self._highest_id(base["tables"].get("ratings", {}), base),
        )

    def merge_version(self, name: str, stage: DataFrame, base: Mapping, run: str) -> Version:
        """Merge a staged batch and write what it changes; the version to publish.

        A table that stays the same keeps its version. A ratings batch reads the
        buckets that its pairs fall in, and writes those in which a pair is new
        or changed; the others keep their files.
        """
        spec, held = TABLES_BY_NAME[name], base["tables"].get(name)
        if held is None or held == self._empty_path(spec):
            return self.write_version(name, self.merge_table(name, stage, base), run)
        if not self._bucketed(spec):
            return self.write_version(name, self.merge_table(name, stage, base), run) if self.changes(name, stage, base) else held
        bucket = F.pmod(F.hash(*spec.key), F.lit(self.fact_buckets))
        # A list of bucket numbers, never longer than the table has buckets.
        numbers = lambda rows: sorted(r[0] for r in rows.select(bucket).distinct().collect())
        whole = self.table(name, base)

        def rows(buckets: list[int]) -> DataFrame:
            return whole if len(buckets) == self.fact_buckets else self._read(name, held, buckets)

        stage = stage.select(*spec.staged_columns)
        changed = numbers(M.changed_rows(rows(numbers(stage)), stage, spec.key, spec.update_columns))
        if not changed:
            return held
        path = self.write_version(name, self._merge_ratings(rows(changed), stage.filter(bucket.isin(changed)), base), run)
        if len(changed) == self.fact_buckets:
            return path
        before = {held: range(self.fact_buckets)} if isinstance(held, str) else held
        left = {folder: [n for n in own if n not in set(changed)] for folder, own in before.items()}
        return {folder: own for folder, own in left.items() if own} | {path: changed}

    def refresh(
        self,
        ratings: DataFrame,
        metadata: DataFrame,
        price_index: DataFrame,
        on_step: Callable[[str], None] | None = None,
    ) -> DataFrame:
        """Refresh all six tables from the three raw exports.

        Steps: create, validate, stage (fresh folders), merge into new versions
        where a batch changes a table, quality gate, publish in one commit, drop
        staging. A broken constraint raises before anything is written, and a
        failed quality rule or another run's publish before the commit, so the
        published tables stay as they were. Returns ``(table_name, row_count)``
        of the published tables.
        """
        step = on_step or (lambda _name: None)
        run, base = _run_id(), self.latest_commit()
        self.create()
        step("created")
        try:
            staged_frames = self.stage_inputs(ratings, metadata, price_index)
            step("validated")
            staged = {}
            for name in TABLE_NAMES:
                staged[name] = self.write_staging(name, staged_frames[name], run)
                step(f"staged:{name}")
            versions = {}
            for name in TABLE_NAMES:
                versions[name] = self.merge_version(name, staged[name], base, run)
                step(f"merged:{name}")
            report = quality_gate(self.spark, {name: self._read(name, version) for name, version in versions.items()})
            step("checked")
            self.publish(versions, run, base)
            step("published")
        finally:
            self.drop_staging(run)
        step("dropped_staging")
        counts = {r["table_name"]: r["observed"] for r in report.filter(F.col("rule") == "not_empty").collect()}
        return self.spark.createDataFrame([(n, counts[n]) for n in TABLE_NAMES], "table_name string, row_count bigint")

    def row_counts(self) -> DataFrame:
        """``(table_name, row_count)`` of the published tables, counted in one job."""
        commit = self.latest_commit()
        parts = [self.table(n, commit).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
                 for n in TABLE_NAMES]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counts = {r["table_name"]: r["row_count"] for r in union.collect()}
        return self.spark.createDataFrame([(n, counts[n]) for n in TABLE_NAMES], "table_name string, row_count bigint")


def _folders(version: Version) -> set[str]:
    return {version} if isinstance(version, str) else set(version)


def _same_path(a: str, b: str) -> bool:
    """Whether two locations are equal, with or without the ``file:`` scheme."""
    return a.removeprefix("file:").strip("/") == b.removeprefix("file:").strip("/")


# ---------------------------------------------------------------------- jobs


def open_scratch_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    """A new, empty warehouse in a fresh folder under the checkpoint root.

    Its namespace is unique too, so several warehouses can share a session.
    """
    root = new_work_dir(spark, label)
    namespace = "wh_" + root.rsplit("-", 1)[-1]
    wh = Warehouse(spark, root, namespace)
    wh.create()
    return wh


def read_refresh_inputs(
    spark: SparkSession, source_dir: str, ratings: str = "ratings", metadata: str = "movies_metadata"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_export_table(spark, source_dir, ratings, "ratings"),
        read_export_table(spark, source_dir, metadata, "movies_metadata"),
        read_export_table(spark, source_dir, "price_index"),
    )


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh an empty warehouse from the three exports; row count per table."""
    wh = open_scratch_warehouse(spark)
    return wh.refresh(*read_refresh_inputs(spark, source_dir))


def warehouse_refresh_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh twice on the same inputs; the published ratings fact after the second run."""
    wh = open_scratch_warehouse(spark)
    inputs = read_refresh_inputs(spark, source_dir)
    wh.refresh(*inputs)
    wh.refresh(*inputs)
    return wh.table("ratings")


def incremental_batch_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh from the first exports, then from the later batches; row counts."""
    wh = open_scratch_warehouse(spark)
    wh.refresh(*read_refresh_inputs(spark, source_dir))
    return wh.refresh(*read_refresh_inputs(spark, source_dir, "rating_updates", "metadata_updates"))


def drop_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables left in the namespace after a refresh: the six published ones only."""
    wh = open_scratch_warehouse(spark)
    wh.refresh(*read_refresh_inputs(spark, source_dir))
    wh.drop_staging()
    return spark.createDataFrame([(n,) for n in wh.list_tables()], "table_name string")


def drop_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop every table of a refreshed warehouse; the names of the dropped tables."""
    wh = open_scratch_warehouse(spark)
    wh.refresh(*read_refresh_inputs(spark, source_dir))
    dropped = wh.drop_all()
    return spark.createDataFrame([(n,) for n in dropped], "table_name string")


def quality_gate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every quality rule over the six staged tables; raises if any failed."""
    from reelhouse.plans.inputs import StagedInputs

    s = StagedInputs(spark, source_dir)
    tables = {
        "ratings": s.fact,
        "movies": s.movies,
        "genre": s.genres,
        "movie_genre": s.bridge,
        "date": s.dates,
        "cpi": s.cpi,
    }
    return quality_gate(spark, tables)


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published movies table of a refreshed warehouse, read through the catalog."""
    wh = open_scratch_warehouse(spark)
    wh.refresh(*read_refresh_inputs(spark, source_dir))
    return wh.table("movies")


def create_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creating the tables of a loaded warehouse again keeps its data: row counts
    after a refresh followed by a second ``create`` from a fresh handle."""
    wh = open_scratch_warehouse(spark)
    wh.refresh(*read_refresh_inputs(spark, source_dir))
    again = Warehouse(spark, wh.root, wh.namespace)
    again.create()
    return again.row_counts()


def _gate_rules(spark: SparkSession, source_dir: str, rule: str) -> DataFrame:
    from reelhouse.operators.quality import quality_report, warehouse_rules
    from reelhouse.plans.inputs import StagedInputs

    s = StagedInputs(spark, source_dir)
    tables = {"ratings": s.fact, "movies": s.movies, "genre": s.genres, "movie_genre": s.bridge,
              "date": s.dates, "cpi": s.cpi}
    return quality_report(spark, tables, [r for r in warehouse_rules() if r.name == rule])


def check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the six staged tables and whether it holds a row."""
    return _gate_rules(spark, source_dir, "not_empty")


def check_expected_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in the four key columns the quality rules expect to be free of them."""
    return _gate_rules(spark, source_dir, "no_null_key")


def merge_published(spark: SparkSession, targets: Mapping[str, DataFrame], batches: Mapping[str, DataFrame]) -> Warehouse:
    """Publish ``targets`` as a warehouse's first state, then merge ``batches``
    into it and publish the results together in one commit."""
    wh = open_scratch_warehouse(spark, "merge")
    first, second, base = _run_id(), _run_id(), wh.latest_commit()
    base = wh.publish({n: wh.write_version(n, wh.merge_table(n, df, base), first) for n, df in targets.items()}, first, base)
    for name, df in batches.items():
        broken = wh.validate(name, df)
        if broken:
            raise ConstraintViolation(broken)
    staged = {n: wh.write_staging(n, df, second) for n, df in batches.items()}
    wh.publish({n: wh.merge_version(n, df, base, second) for n, df in staged.items()}, second, base)
    wh.drop_staging(second)
    return wh


def ratings_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the later ratings batch into the ratings fact, keeping issued ids."""
    target = staging.ratings_fact(read_export_table(spark, source_dir, "ratings"))
    batch = staging.ratings_fact(read_export_table(spark, source_dir, "rating_updates"))
    return merge_published(spark, {"ratings": target}, {"ratings": batch}).table("ratings")


def ratings_merge_keep_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the later ratings batch into a fact that keeps every copy of a pair.

    For warehouses that were loaded without removing repeated pairs. Null ids in
    the batch fail before anything is written.
    """
    keys, spec = ["user_id", "movie_id"], TABLES_BY_NAME["ratings"]
    raw = read_export_table(spark, source_dir, "ratings")
    updates = read_export_table(spark, source_dir, "rating_updates", "ratings")
    winners = staging.ratings_fact(updates)  # refuses null ids
    rows, batch = (
        df.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating") for df in (raw, updates)
    )
    wh = open_scratch_warehouse(spark, "copies")
    numbered = M.number_in_key_order(rows, [*keys, "rating"], spec.surrogate).select(*spec.columns)
    first, second = _run_id(), _run_id()
    loaded = wh.write_version("ratings", numbered.repartition(wh.fact_buckets, *keys), first)
    base = wh.publish({"ratings": loaded}, first, wh.latest_commit())
    merged = M.upsert_keep_copies(
        wh.table("ratings", base), batch, winners, keys, spec.surrogate, ["rating"], inserted_partitions=wh.fact_buckets
    )
    wh.publish({"ratings": wh.write_version("ratings", merged, second)}, second, base)
    return wh.table("ratings")


def _metadata_pair(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_export_table(spark, source_dir, "movies_metadata"),
        read_export_table(spark, source_dir, "metadata_updates", "movies_metadata"),
    )


def movies_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-1 upsert of the later metadata batch into the movie dimension."""
    old, new = _metadata_pair(spark, source_dir)
    wh = merge_published(spark, {"movies": staging.movie_dimension(old)}, {"movies": staging.movie_dimension(new)})
    return wh.table("movies")


def _genre_and_bridge(spark: SparkSession, source_dir: str) -> Warehouse:
    old, new = _metadata_pair(spark, source_dir)
    targets = {"genre": staging.genre_dimension(old), "movie_genre": staging.movie_genre_bridge(old)}
    batches = {"genre": staging.genre_dimension(new), "movie_genre": staging.movie_genre_bridge(new)}
    return merge_published(spark, targets, batches)


def genre_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the later batch's genres; published together with the bridge."""
    return _genre_and_bridge(spark, source_dir).table("genre")


def movie_genre_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert the later batch's movie-genre pairs; published together with genres."""
    return _genre_and_bridge(spark, source_dir).table("movie_genre")


def date_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the later batch's release dates into the date dimension."""
    old, new = _metadata_pair(spark, source_dir)
    wh = merge_published(spark, {"date": staging.date_dimension(old)}, {"date": staging.date_dimension(new)})
    return wh.table("date")


def publish_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the published movies table with its merge with the later batch.

    The new version is computed from the published table itself and written
    to its own folder; the switch happens only after it is complete.
    """
    old, new = _metadata_pair(spark, source_dir)
    wh = open_scratch_warehouse(spark, "publish")
    first = _run_id()
    base = wh.publish({"movies": wh.write_version("movies", staging.movie_dimension(old), first)}, first, wh.latest_commit())
    merged = M.upsert(wh.table("movies", base), staging.movie_dimension(new), ["movie_id"])
    second = _run_id()
    path = wh.write_version("movies", merged, second)
    quality_gate(spark, {"movies": spark.read.parquet(path)}, [r for r in _movie_rules()])
    wh.publish({"movies": path}, second, base)
    return wh.table("movies")


def _movie_rules():
    from reelhouse.operators.quality import no_null, not_empty

    return [not_empty("movies"), no_null("movies", "movie_id")]


# ---------------------------------------------------------------------- the same rules in SQL
# What the refresh and merge jobs publish, stated in DuckDB SQL over the raw
# export views.

_COUNTS = """
SELECT 'ratings' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'genre', count(*) FROM genres
UNION ALL SELECT 'movie_genre', count(*) FROM bridge
UNION ALL SELECT 'date', count(*) FROM dates
UNION ALL SELECT 'cpi', count(*) FROM cpi"""

WAREHOUSE_REFRESH_SQL = f"""
WITH {staging.ratings_fact_ctes()}, {staging.movies_ctes()}, {staging.genre_ctes()}, {staging.dates_ctes()},
{staging.cpi_ctes()} {_COUNTS}"""

REFRESH_RESUME_AFTER_STOP_SQL = WAREHOUSE_REFRESH_SQL

WAREHOUSE_REFRESH_RERUN_SQL = f"""
WITH {staging.ratings_fact_ctes()}
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id) AS BIGINT) AS user_movie_id, user_id, movie_id, rating
FROM fact"""

QUALITY_GATE_SQL = f"""
WITH {staging.ratings_fact_ctes()}, {staging.movies_ctes()}, {staging.genre_ctes()}, {staging.dates_ctes()},
{staging.cpi_ctes()},
counts AS ({_COUNTS})
SELECT table_name, 'not_empty' AS rule, row_count AS observed, row_count >= 1 AS passed FROM counts
UNION ALL SELECT 'movies', 'no_null_key', count(*) FILTER (WHERE movie_id IS NULL), count(*) FILTER (WHERE movie_id IS NULL) = 0
          FROM movies
UNION ALL SELECT 'genre', 'no_null_key', count(*) FILTER (WHERE genre_id IS NULL), count(*) FILTER (WHERE genre_id IS NULL) = 0
          FROM genres
UNION ALL SELECT 'date', 'no_null_key', count(*) FILTER (WHERE release_date IS NULL),
          count(*) FILTER (WHERE release_date IS NULL) = 0 FROM dates
UNION ALL SELECT 'cpi', 'no_null_key', count(*) FILTER (WHERE date_cd IS NULL), count(*) FILTER (WHERE date_cd IS NULL) = 0
          FROM cpi"""

_RATINGS_MERGE_CTES = f"""{staging.ratings_fact_ctes('ratings', 'old')}, {staging.ratings_fact_ctes('rating_updates', 'new')},
t AS (SELECT row_number() OVER (ORDER BY user_id, movie_id) AS user_movie_id, user_id, movie_id, rating FROM old),
top_id AS (SELECT max(user_movie_id) AS m FROM t),
ins AS (SELECT n.user_id, n.movie_id, n.rating FROM new n
        WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = n.user_id AND t.movie_id = n.movie_id)),
merged AS (
  SELECT t.user_movie_id, t.user_id, t.movie_id, CASE WHEN n.user_id IS NOT NULL THEN n.rating ELSE t.rating END AS rating
  FROM t LEFT JOIN new n ON n.user_id = t.user_id AND n.movie_id = t.movie_id
  UNION ALL
  SELECT top_id.m + row_number() OVER (ORDER BY user_id, movie_id), user_id, movie_id, rating FROM ins CROSS JOIN top_id)"""

RATINGS_MERGE_SQL = f"""
WITH {_RATINGS_MERGE_CTES}
SELECT CAST(user_movie_id AS BIGINT) AS user_movie_id, user_id, movie_id, rating FROM merged"""

RATINGS_MERGE_KEEP_COPIES_SQL = f"""
WITH {staging.ratings_fact_ctes('rating_updates', 'new')},
t AS (SELECT row_number() OVER (ORDER BY userId, movieId, rating NULLS FIRST) AS user_movie_id,
             userId AS user_id, movieId AS movie_id, rating FROM ratings),
ins AS (SELECT userId AS user_id, movieId AS movie_id, rating FROM rating_updates u
        WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = u.userId AND t.movie_id = u.movieId))
SELECT t.user_movie_id, t.user_id, t.movie_id, CASE WHEN n.user_id IS NOT NULL THEN n.rating ELSE t.rating END AS rating
FROM t LEFT JOIN new n ON n.user_id = t.user_id AND n.movie_id = t.movie_id
UNION ALL
SELECT (SELECT count(*) FROM t) + row_number() OVER (ORDER BY user_id, movie_id, rating NULLS FIRST), user_id, movie_id, rating
FROM ins"""

_MOVIES_MERGE_CTES = f"""{staging.movies_ctes('movies_metadata', 'm_old')}, {staging.movies_ctes('metadata_updates', 'm_new')},
movies AS (SELECT * FROM m_new UNION ALL SELECT * FROM m_old WHERE movie_id NOT IN (SELECT movie_id FROM m_new))"""

MOVIES_MERGE_SQL = f"WITH {_MOVIES_MERGE_CTES} SELECT * FROM movies"
PUBLISH_TABLE_SQL = MOVIES_MERGE_SQL

_GENRE_MERGE_CTES = f"""{staging.genre_ctes('movies_metadata', 'o_')}, {staging.genre_ctes('metadata_updates', 'n_')},
genres AS (SELECT * FROM n_genres UNION ALL SELECT * FROM o_genres WHERE genre_id NOT IN (SELECT genre_id FROM n_genres)),
bridge AS (SELECT * FROM o_bridge UNION SELECT * FROM n_bridge)"""

GENRE_MERGE_SQL = f"WITH {_GENRE_MERGE_CTES} SELECT * FROM genres"
MOVIE_GENRE_MERGE_SQL = f"WITH {_GENRE_MERGE_CTES} SELECT * FROM bridge"

_DATE_MERGE_CTES = f"""{staging.dates_ctes('movies_metadata', 'o_dates')}, {staging.dates_ctes('metadata_updates', 'n_dates')},
dates AS (SELECT * FROM n_dates UNION ALL SELECT * FROM o_dates WHERE release_date NOT IN (SELECT release_date FROM n_dates))"""

DATE_MERGE_SQL = f"WITH {_DATE_MERGE_CTES} SELECT * FROM dates"

INCREMENTAL_BATCH_REFRESH_SQL = f"""
WITH {_RATINGS_MERGE_CTES}, fact AS (SELECT * FROM merged), {_MOVIES_MERGE_CTES}, {_GENRE_MERGE_CTES},
{_DATE_MERGE_CTES}, {staging.cpi_ctes()} {_COUNTS}"""

TABLE_SCAN_SQL = staging.MOVIE_DIMENSION_LOAD_SQL
CREATE_TABLES_SQL = WAREHOUSE_REFRESH_SQL
CHECK_NOT_EMPTY_SQL = f"SELECT * FROM ({QUALITY_GATE_SQL}) WHERE rule = 'not_empty'"
CHECK_EXPECTED_VALUE_SQL = f"SELECT * FROM ({QUALITY_GATE_SQL}) WHERE rule = 'no_null_key'"

DROP_STAGING_SQL = """
SELECT table_name FROM (VALUES ('ratings'), ('movies'), ('genre'), ('movie_genre'), ('date'), ('cpi')) t(table_name)"""
DROP_ALL_TABLES_SQL = DROP_STAGING_SQL
