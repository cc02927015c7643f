"""Shared workspace directory for job outputs and training run records."""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.operators.intervals import interval_levels, quantile_levels
from postsignal.operators.runs import NoFinishedRunError, latest_run
from postsignal.session import scratch_folder
from postsignal.settings import Settings
from postsignal.sources import files
from postsignal.sources.outputs import Output
from postsignal.sources.tables import (
    TableDescriptor,
    read_stored_table,
    read_table,
    table_path,
)
from postsignal.sources.versions import VersionStore

RUN_TABLES = ("predictions", "coefficients", "importances")


def timestamp(dt: datetime | None = None) -> str:
    """Format a datetime (default: now) as a UTC ISO 8601 string that sorts chronologically."""
    return (dt or datetime.now()).astimezone(UTC).isoformat(timespec="microseconds")


@dataclass
class RunRecord:
    """Metadata for a training run. It is not saved until all of the run's artifacts have been written."""

    run_id: str
    model_type: str
    test_size: float
    log1p_target: bool
    started_at: str
    finished_at: str | None = None
    tracking_id: str | None = None
    settings: dict[str, Any] = field(default_factory=dict)
    intervals: list[tuple[float, float]] = field(default_factory=list)
    solver_steps: dict[str, int] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)
    metrics: dict[str, float | None] = field(default_factory=dict)
    evaluation_metrics: dict[str, float | None] = field(default_factory=dict)
    tables: dict[str, TableDescriptor] = field(default_factory=dict)

    @classmethod
    def begin(
        cls, spark: SparkSession, model_type: str, settings: Settings
    ) -> RunRecord:
        """Create a record for a new run, using the Spark application ID as its tracking ID."""
        now = datetime.now(UTC)
        return cls(
            run_id=f"{model_type}_{now:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}",
            model_type=model_type,
            test_size=settings.split.test_size,
            log1p_target=settings.log1p_target,
            started_at=timestamp(now),
            tracking_id=spark.sparkContext.applicationId,
            settings=asdict(settings),
        )

    @classmethod
    def read(cls, spark: SparkSession, run_folder: str) -> RunRecord | None:
        """Read the run's record, or return None if the run has not finished."""
        latest_version = VersionStore(spark, f"{run_folder}/record").newest()
        return (
            cls(**files.read_json(spark, f"{latest_version.path}/run.json"))
            if latest_version
            else None
        )


@dataclass
class Run:
    """A finished run with its test predictions and optional coefficients or feature importances."""

    record: RunRecord
    predictions: DataFrame
    coefficients: DataFrame | None = None
    importances: DataFrame | None = None


def latest_archived_run(spark: SparkSession, data_dir: str) -> Run:
    """Load the latest finished run from the archive tables (``runs``, ``run_predictions``, etc.)."""
    row = latest_run(read_table(spark, data_dir, "runs"))
    if row is None:
        raise NoFinishedRunError(f"No run in {data_dir} has finished.")
    tables = {
        name: read_table(spark, data_dir, f"run_{name}").filter(
            F.col("run_id") == row.run_id
        )
        for name in RUN_TABLES
        if name == "predictions"
        or files.exists(spark, table_path(data_dir, f"run_{name}"))
    }
    record = RunRecord(
        run_id=row.run_id,
        model_type=row.model_type,
        test_size=row.test_size,
        log1p_target=row.log1p_target,
        started_at=timestamp(row.started_at),
        finished_at=timestamp(row.finished_at),
        tracking_id=row.tracking_id,
        intervals=interval_levels(quantile_levels(tables["predictions"])),
    )
    return Run(record, **tables)


@dataclass(frozen=True)
class Workspace:
    """Storage for job outputs, with one folder per run under ``runs``. ``root`` must be accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create a workspace in the session's shared folder."""
        return cls(spark, scratch_folder(spark, "workspace"))

    def output(self, name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.root}/{name}")

    def result(self, name: str, path: str | None = None) -> Output:
        """Return an output for external consumers at ``path``, defaulting to ``name`` under the workspace root."""
        return Output(self.spark, path or f"{self.root}/{name}")

    def run_folder(self, run_id: str) -> str:
        return f"{self.root}/runs/{files.escape_path_segment(run_id)}"

    def run_output(self, run_id: str, name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.run_folder(run_id)}/{name}")

    def save_record(self, record: RunRecord) -> None:
        """Upsert a run's record."""
        with self.run_output(record.run_id, "record").add() as folder:
            files.write_json(self.spark, f"{folder}/run.json", asdict(record))

    def record(self, run_id: str) -> RunRecord | None:
        return RunRecord.read(self.spark, self.run_folder(run_id))

    def records(self) -> list[RunRecord]:
        """Return run records by ascending finish time. Incomplete runs have no record and are skipped."""
        folder_names = files.list_names(self.spark, f"{self.root}/runs")
        records = filter(
            None,
            (
                RunRecord.read(self.spark, f"{self.root}/runs/{name}")
                for name in folder_names
            ),
        )
        return sorted(records, key=lambda record: (record.finished_at, record.run_id))

    def latest_run(self, *model_types: str) -> Run:
        """Return the latest finished run trained in this workspace, optionally filtered by model type."""
        return self.open_run(self._trained(*model_types)[-1])

    def open_run(self, record: RunRecord) -> Run:
        tables = {
            name: read_stored_table(self.spark, record.tables[name])
            for name in RUN_TABLES
            if name in record.tables
        }
        return Run(record, **tables)

    def history(self) -> tuple[DataFrame, DataFrame]:
        """Return the runs trained in this workspace and their predictions, in the schemas the run operators expect."""
        records = self._trained()
        rows = [
            (
                record.run_id,
                record.model_type,
                datetime.fromisoformat(record.finished_at),
            )
            for record in records
        ]
        runs = self.spark.createDataFrame(
            rows, "run_id string, model_type string, finished_at timestamp"
        )
        paths_by_schema = defaultdict(list)
        for table in (record.tables["predictions"] for record in records):
            paths_by_schema[table["schema"]].append(table["path"])
        predictions = (
            self.spark.read.schema(schema).parquet(*paths)
            for schema, paths in paths_by_schema.items()
        )
        return runs, reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), predictions
        )

    def _trained(self, *model_types: str) -> list[RunRecord]:
        trained = [
            record for record in self.records() if "predictions" in record.tables
        ]
        matching = [
            record
            for record in trained
            if not model_types or record.model_type in model_types
        ]
        if not matching:
            run_type = " or ".join(model_types) or "training"
            raise NoFinishedRunError(
                f"No {run_type} run has finished in {self.root}. Train a model first."
            )
        return matching
