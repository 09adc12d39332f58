"""The data lake: partitioned Parquet tables, isolated by tenant.

    <root>/<layer>/tenants/<tenant>/[<source>/]<object>/[region=../country=../][year=../month=../day=../]

Tables with the location columns ``_region`` and ``_country`` are partitioned by location. Every layer except
Gold is partitioned by the UTC date of the run that wrote the rows; a Gold view holds its latest run, plus
any closed months under ``region=../year=../month=..``. Jobs access storage only through a
:class:`TenantLake`, which cannot address another tenant's paths.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallylake.functions.columns import quoted
from tallylake.functions.times import to_utc
from tallylake.operators.keyed import union_all
from tallylake.session import (
    MAX_TENANTS,
    Result,
    collect_at_most,
    run_concurrently,
    materialize,
)
from tallylake.sources import storage
from tallylake.sources.folders import (
    DATE_PARTITIONS,
    FULL_SCOPE,
    LOCATION_PARTITIONS,
    Scope,
    date_partition_columns,
    folder_name,
    leaves_folder,
    location_partition_value,
    location_partition_columns,
)
from tallylake.sources.tables import Schema, as_struct, create_empty_df

log = logging.getLogger(__name__)

RAW, QUARANTINE, BRONZE, SILVER, GOLD = LAYERS = (
    "raw",
    "quarantine",
    "bronze",
    "silver",
    "gold",
)

# Write states for data that is overwritten as a unit: a snapshot, a month or a view.
WRITING, COMPLETE = "writing", "complete"

# Appended to the stored name of a column that collides with a partition key.
_COLLISION_SUFFIX = "~field"


def run_date(run_time: datetime) -> date:
    return to_utc(run_time).date()


@dataclass(frozen=True)
class LeafPartition:
    """All rows of one leaf partition. ``name`` is its path relative to the table root."""

    name: str
    rows: DataFrame
    rows_per_file: int


@dataclass(frozen=True)
class Table:
    """One tenant's table, partitioned by ``dates`` and, if it has location columns, by ``places``."""

    spark: SparkSession
    path: str
    dates: tuple[str, ...] = DATE_PARTITIONS
    places: tuple[str, ...] = LOCATION_PARTITIONS

    def by_month(self) -> "Table":
        """Return the table of a view's closed months. It shares the view's directory but none of its files."""
        return replace(self, dates=DATE_PARTITIONS[:2], places=LOCATION_PARTITIONS[:1])

    def read(
        self, scope: Scope = FULL_SCOPE, schema: Schema | None = None
    ) -> DataFrame | None:
        """Return the rows in ``scope``, or None if nothing was written there. Raise if a view is partially written.

        Partitions outside the scope are not read. If ``schema`` is omitted, it is inferred from a file in the scope.
        """
        filters = scope.values()
        if not self.dates and filters.keys() & set(DATE_PARTITIONS):
            return self.by_month().read(scope, schema)
        if self.dates != DATE_PARTITIONS:
            if "day" in filters:
                raise ValueError(
                    f"{self.path} is kept by month and cannot be read by day"
                )
            self._require_complete(self._states(scope))
        is_location_partitioned = (
            storage.find_last_path(self.spark, f"{self.path}/region=*") is not None
        )
        df = (
            self._read_by_place(scope, schema)
            if is_location_partitioned
            else self._read_unplaced(scope, schema)
        )
        for key in LOCATION_PARTITIONS:
            if (
                df is not None
                and key in filters
                and not (is_location_partitioned and key in self.places)
            ):
                # A table without location partitions may still have data columns with the same names.
                df = df.filter(
                    F.lower(f"_{key}" if is_location_partitioned else key)
                    == F.lower(F.lit(filters[key]))
                )
        return df

    def _read_unplaced(self, scope: Scope, schema: Schema | None) -> DataFrame | None:
        pattern = self.path + scope.pattern(self.dates)
        sample_dir = storage.find_last_path(self.spark, pattern)
        if sample_dir is None or not storage.find_parquet_file(self.spark, sample_dir):
            return None
        reader = self.spark.read.schema(
            schema or self.spark.read.parquet(sample_dir).schema
        )
        return reader.parquet(pattern, recursiveFileLookup=True)

    def _read_by_place(self, scope: Scope, schema: Schema | None) -> DataFrame | None:
        partition_keys = self.places + self.dates
        pattern = self.path + scope.pattern(partition_keys)
        filters = {
            key: value for key, value in scope.values().items() if key in partition_keys
        }
        use_glob = filters or (
            self.dates != DATE_PARTITIONS and self.by_month()._states(FULL_SCOPE)
        )
        if use_glob or schema is None:
            sample_dir = storage.find_last_path(self.spark, pattern)
            if sample_dir is None:
                return None
            schema = (
                schema or self.spark.read.parquet(sample_dir.replace("}", r"\}")).schema
            )
        stored_fields = [
            StructField(_to_stored_name(field.name), field.dataType)
            for field in as_struct(schema)
        ]
        # Declare partition columns as strings to preserve leading zeros.
        reader = self.spark.read.schema(
            StructType(
                [
                    *stored_fields,
                    *(StructField(name, StringType()) for name in partition_keys),
                ]
            )
        )
        if use_glob and not self.is_streamed():
            df = reader.option("basePath", self.path).parquet(pattern)
        else:
            df = reader.parquet(self.path)
        for key, value in filters.items():
            df = df.filter(
                F.col(key)
                == (
                    location_partition_value(F.lit(value))
                    if key in LOCATION_PARTITIONS
                    else value
                )
            )
        return _rename_columns(
            df.drop(*partition_keys), lambda name: name.removesuffix(_COLLISION_SUFFIX)
        )

    def is_streamed(self) -> bool:
        """Return whether this table is a streaming sink, whose metadata log determines which files are visible."""
        return storage.exists(self.spark, f"{self.path}/_spark_metadata")

    def append(self, rows: DataFrame, day: date | Column) -> None:
        """Append to the date partition without a shuffle. With location columns, ``day`` may vary per row."""
        if self.is_streamed():
            raise ValueError(
                f"{self.path} is written by a stream, whose readers would not see appended files"
            )
        self._write(rows, day, "append")

    def replace(
        self,
        rows: DataFrame,
        day: date | None = None,
        *,
        state_meanwhile: str = WRITING,
        beside: Sequence[LeafPartition] = (),
        **metrics: Column,
    ) -> dict:
        """Overwrite an undated table, or only the date or month partitions of ``day``, with ``rows``.

        Returns the count of ``rows`` and the aggregate ``metrics``, all observed during the write. The rows are
        not shuffled (see :func:`repartition_by_location`), and must not be read from the data being overwritten.

        The leaf partitions in ``beside`` are also written, but are excluded from the metrics. Tasks must sort
        ``rows`` by partition to write them, whereas a leaf partition is written directly without that buffering.
        """
        scope, observation = Scope.on(day), Observation()
        existing_dirs = storage.glob_paths(
            self.spark, self.path + scope.pattern(self.places + self.dates)
        )
        old_file_by_dir = {
            partition_dir: storage.find_parquet_file(self.spark, partition_dir)
            for partition_dir in existing_dirs
        }
        metrics["rows"] = F.count("*")
        observed_df = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        self._mark(scope, state_meanwhile)
        # With nothing to overwrite, append so that Spark does not move each partition directory individually.
        self._write(
            observed_df,
            day,
            (
                "append"
                if _has_location_columns(rows) and not old_file_by_dir
                else "overwrite"
            ),
        )
        run_concurrently(self.spark, self._write_folder, beside)
        # Dynamic partition overwrite replaces only the locations in the new data. Empty the stale partitions.
        for partition_dir, old_file in old_file_by_dir.items():
            if old_file and storage.exists(self.spark, old_file):
                _rename_columns(rows.limit(0), _to_stored_name).write.mode(
                    "overwrite"
                ).parquet(partition_dir)
        self._mark(scope, COMPLETE)
        return observation.get

    def latest_snapshot(self, as_of: date) -> tuple[date, str] | None:
        """Return the date and state of the latest snapshot on or before ``as_of``."""
        for marker in storage.glob_paths(self.spark, f"{self._marker(FULL_SCOPE)}.*"):
            day, _, state = marker.rpartition("/")[2].split(".")
            if day <= as_of.isoformat():
                return date.fromisoformat(day), state
        return None

    def read_snapshot(
        self, as_of: date, schema: Schema | None = None
    ) -> DataFrame | None:
        """Read the latest snapshot on or before ``as_of``. Raise if it is partially written."""
        latest = self.latest_snapshot(as_of)
        if latest is None:
            return None
        self._require_complete(dict([latest]))
        return self.read(Scope.on(latest[0]), schema)

    def _marker(self, scope: Scope) -> str:
        """Return the marker path prefix for a scope's dates. A view's markers are outside it to survive overwrites."""
        date_pattern = "-".join(scope.values().get(key, "[0-9]*") for key in self.dates)
        if self.dates == DATE_PARTITIONS:
            return f"{self.path}/_snapshots/{date_pattern}"
        parent, _, name = self.path.rpartition("/")
        return f"{parent}/_states/{name}/{date_pattern or 'latest'}"

    def _mark(self, scope: Scope, state: str) -> None:
        """Write a state marker. For each date, the marker with the highest sequence number is current."""
        sequence_number = len(
            list(storage.glob_paths(self.spark, f"{self._marker(scope)}.*"))
        )
        storage.create_marker_file(
            self.spark, f"{self._marker(scope)}.{sequence_number:06}.{state}"
        )

    def _states(self, scope: Scope) -> dict[str, str]:
        markers = reversed(
            list(storage.glob_paths(self.spark, f"{self._marker(scope)}.*"))
        )
        return dict(marker.rpartition("/")[2].split(".")[::2] for marker in markers)

    def _require_complete(self, states: dict) -> None:
        for period, state in states.items():
            if state != COMPLETE:
                raise RuntimeError(
                    f"{self.path} ({period}) is not complete; run its job again"
                )

    def _write(self, rows: DataFrame, day: date | Column | None, mode: str) -> None:
        if _has_location_columns(rows):
            partition_cols = location_partition_columns(
                self.places
            ) | date_partition_columns(F.lit(day), self.dates)
            writer = (
                _rename_columns(rows, _to_stored_name)
                .withColumns(partition_cols)
                .write.partitionBy(*partition_cols)
            )
            writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(
                self.path
            )
        else:
            rows.write.mode(mode).parquet(self.path + Scope.on(day).pattern(self.dates))

    def _write_folder(self, partition: LeafPartition) -> None:
        writer = _rename_columns(partition.rows, _to_stored_name).write.option(
            "maxRecordsPerFile", partition.rows_per_file
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.mode("overwrite").parquet(f"{self.path}/{partition.name}")


def _has_location_columns(rows: DataFrame) -> bool:
    return {"_region", "_country"} <= set(rows.columns)


def _to_stored_name(name: str) -> str:
    return (
        name + _COLLISION_SUFFIX
        if name.lower() in LOCATION_PARTITIONS + DATE_PARTITIONS
        else name
    )


def _rename_columns(rows: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    new_names = list(map(rename_fn, rows.columns))
    return rows if new_names == rows.columns else rows.toDF(*new_names)


def repartition_by_location(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Rebalance by location before writing, so a small country yields one file and a large one is still split."""
    if not _has_location_columns(rows):
        return rows
    partition_hash = F.xxhash64(*extra_keys, F.lower("_region"), F.lower("_country"))
    return (
        rows.withColumn("_folder", partition_hash)
        .hint("rebalance", "_folder")
        .drop("_folder")
    )


@dataclass(frozen=True)
class TenantLake:
    """The part of the lake that belongs to one tenant."""

    spark: SparkSession
    root: str
    name: str

    def folder(self, area: str) -> str:
        """Return the tenant's directory in a layer, or in another top-level area such as the run records."""
        return f"{self.root.rstrip('/')}/{area}/tenants/{folder_name(self.name)}"

    def table(self, layer: str, name: str, source: str | None = None) -> Table:
        segments = (
            [source, name.lower()]
            if _is_partitioned_by_source(layer)
            else [name.lower()]
        )
        return self._table(layer, list(map(folder_name, segments)))

    def tables(
        self, layer: str, name: str | None = None, source: str | None = None
    ) -> list[Table]:
        """List the existing tables in a layer, optionally filtered by object name and source."""
        segments = (
            [source, name and name.lower()]
            if _is_partitioned_by_source(layer)
            else [name and name.lower()]
        )
        pattern = "/".join(
            folder_name(segment) if segment else "[^._]*" for segment in segments
        )
        paths = storage.glob_paths(self.spark, f"{self.folder(layer)}/{pattern}")
        return [self._table(layer, path.split("/")[-len(segments) :]) for path in paths]

    def scan(
        self,
        layer: str,
        name: str | None = None,
        source: str | None = None,
        scope: Scope = FULL_SCOPE,
        schema: Schema | None = None,
    ) -> DataFrame | None:
        """Union the rows in ``scope`` across a layer's matching :meth:`tables`. Return None if there is no data."""
        tables = self.tables(layer, name, source)
        dfs = [df for table in tables if (df := table.read(scope, schema)) is not None]
        return union_all(dfs) if dfs else None

    def _table(self, layer: str, segments: Sequence[str]) -> Table:
        return Table(
            self.spark,
            "/".join([self.folder(layer), *segments]),
            () if layer == GOLD else DATE_PARTITIONS,
        )


def _is_partitioned_by_source(layer: str) -> bool:
    if layer not in LAYERS:
        raise ValueError(f"Unknown layer {layer!r}; the layers are {', '.join(LAYERS)}")
    return layer in (RAW, BRONZE)


@dataclass(frozen=True)
class Lake:
    """A lake root and the tenants that jobs run for."""

    spark: SparkSession
    root: str
    tenants: Sequence[str]

    def tenant(self, name: str) -> TenantLake:
        if leaves_folder(name):
            raise ValueError(f"{name!r} cannot name a folder of the lake")
        if name not in self.tenants:
            raise ValueError(f"Unknown tenant {name!r}")
        return TenantLake(self.spark, self.root, name)

    def each(self, job: Callable[[TenantLake], Result]) -> dict[str, Result]:
        """Run a job for every tenant concurrently. A failed or rejected tenant does not stop the others."""
        tenant_ids = sorted(set(self.tenants))
        return dict(
            zip(
                tenant_ids,
                run_concurrently(
                    self.spark, lambda name: job(self.tenant(name)), tenant_ids
                ),
            )
        )

    def distribute(
        self, rows: DataFrame, write_fn: Callable[[TenantLake, DataFrame], Result]
    ) -> dict[str, Result]:
        """Materialize a multi-tenant DataFrame once, then call ``write_fn`` with each tenant's partition."""
        partitioned_df = materialize_by_tenant(rows)
        return self.each(
            lambda tenant: write_fn(
                tenant, read_tenant_partition(partitioned_df, tenant)
            )
        )

    def gather(
        self, read_fn: Callable[[TenantLake], DataFrame | None], schema: Schema
    ) -> DataFrame:
        """Call ``read_fn`` for each tenant and union the results, selecting the columns in ``schema``."""
        empty_df = create_empty_df(self.spark, schema)
        dfs = [
            df.selectExpr(*map(quoted, empty_df.columns))
            for df in self.each(read_fn).values()
            if df is not None
        ]
        return union_all(dfs) if dfs else empty_df


def materialize_by_tenant(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Materialize ``rows`` partitioned by tenant and clustered by location, for :func:`read_tenant_partition`."""
    partitioned_df = repartition_by_location(rows, "tenant_id").withColumn(
        "_owner", F.md5("tenant_id")
    )
    return materialize(partitioned_df, filed_by=["_owner", *extra_keys])


def read_tenant_partition(partitioned_df: DataFrame, tenant: TenantLake) -> DataFrame:
    tenant_id = F.lit(tenant.name)
    return partitioned_df.filter(
        (F.col("_owner") == F.md5(tenant_id)) & (F.col("tenant_id") == tenant_id)
    ).drop("_owner")


def collect_tenant_ids(rows: DataFrame) -> list[str]:
    """Collect the distinct ``tenant_id`` values in sorted order."""
    return sorted(
        name
        for (name,) in collect_at_most(
            rows.select("tenant_id").distinct(), MAX_TENANTS, "tenants"
        )
    )


def filter_path_safe_tenants(tenants: Sequence[str]) -> list[str]:
    """Filter tenant names found in data to those that are path-safe, logging a warning for each rejected name."""
    for name in filter(leaves_folder, tenants):
        log.warning("Refusing the tenant %r, whose name would leave its folder", name)
    return [name for name in tenants if not leaves_folder(name)]
