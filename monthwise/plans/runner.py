"""Feature job orchestration. An interrupted run resumes without rerunning completed jobs."""

import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from monthwise.months import Months
from monthwise.operators.windows import Bounds
from monthwise.plans import dialogs, embeddings, geo, labels, samples, transactions
from monthwise.plans.common import LABEL_TABLES, ORIGIN, load_inflation_factors
from monthwise.plans.embeddings import FEATURE_KINDS
from monthwise.session import run_concurrently, create_small_dataframe
from monthwise.sources.files import Files
from monthwise.sources.readers import Inputs, InputsOrFolder, load_all
from monthwise.sources.tables import Outputs, timestamped_name

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureJob:
    """A job function, its input tables, and its output ``parts`` if it writes multiple tables."""

    run: Callable[..., DataFrame]
    reads: tuple[str, ...]
    parts: tuple[str, ...] = ()


_REQUESTS = "feature_requests"

FEATURE_JOBS = {
    job.run.__name__: job
    for job in (
        FeatureJob(transactions.compact_transactions, ("trx_events",)),
        FeatureJob(labels.compact_targets, LABEL_TABLES, ("all",)),
        FeatureJob(transactions.normalize_transactions, ("trx_events", "inflation")),
        FeatureJob(samples.build_training_sample, (*LABEL_TABLES, "holdout_keys")),
        FeatureJob(labels.purchase_history_features, LABEL_TABLES),
        FeatureJob(geo.geo_cell_month_stats, ("geo_events", "train_targets")),
        FeatureJob(geo.geo_client_cell_shares, ("geo_events",)),
        FeatureJob(geo.geo_client_top_cell, ("geo_events",)),
        FeatureJob(geo.geo_cell_popularity, ("geo_events", _REQUESTS, *LABEL_TABLES)),
        FeatureJob(geo.geo_client_features, ("geo_events", _REQUESTS, *LABEL_TABLES)),
        FeatureJob(
            dialogs.dialog_topic_features, ("dialogs", "dialog_topics", _REQUESTS)
        ),
        FeatureJob(dialogs.dialog_chunk_features, ("dialogs", _REQUESTS)),
        FeatureJob(dialogs.dialog_trajectory_features, ("dialogs",)),
        FeatureJob(
            embeddings.sequence_embedding_features, ("seq_embeddings",), FEATURE_KINDS
        ),
        FeatureJob(
            embeddings.sequence_centroid_features,
            ("seq_embeddings", *LABEL_TABLES),
            FEATURE_KINDS,
        ),
        FeatureJob(embeddings.dialog_centroid_features, ("dialogs", *LABEL_TABLES)),
        FeatureJob(
            embeddings.embedding_side_features, ("seq_embeddings", *LABEL_TABLES)
        ),
    )
}


def run_feature_jobs(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    jobs: Sequence[str] = (),
    use_sample: bool = False,
    months: Months | None = None,
    origin: date = ORIGIN,
    bounds: Bounds = "calendar",
    snap: bool = True,
    positional: bool = False,
    include_self: bool = False,
    at_once: int = 6,
) -> DataFrame:
    """Run the named feature jobs (default: all) after their dependencies, and return each job's output row count.

    Downstream jobs read the compacted labels and the cell table written by upstream jobs; with
    ``use_sample`` they also use the training sample as their key list. Completed jobs are recorded in
    ``<output_dir>/_run`` and skipped on restart, so new input data requires a new output directory.

    The options from ``months`` to ``include_self`` are passed to every job that accepts them. If ``months`` is
    omitted, each job uses its own default.
    """
    if unknown_jobs := [name for name in jobs if name not in FEATURE_JOBS]:
        raise ValueError(
            f"Unknown jobs {unknown_jobs}; choose from {list(FEATURE_JOBS)}"
        )
    dependencies = {name: _get_dependencies(name, use_sample) for name in FEATURE_JOBS}
    required_jobs = {
        required
        for name in jobs or FEATURE_JOBS
        for required in (name, *dependencies[name])
    }
    jobs_to_run = [name for name in FEATURE_JOBS if name in required_jobs]

    tables = {table for name in jobs_to_run for table in FEATURE_JOBS[name].reads}
    _validate_input_tables(
        spark, inputs, tables - {_REQUESTS} if use_sample else tables
    )

    options = {
        "origin": origin,
        "bounds": bounds,
        "snap": snap,
        "positional": positional,
        "include_self": include_self,
    }
    if months:
        options |= {
            "months": months,
            "first_month": months.first,
            "month_count": months.count(),
        }
    manifest = _RunManifest(
        Inputs.of(inputs), Outputs(spark, output_dir), use_sample, options
    )
    row_counts: dict[str, int] = {}
    while ready := [
        name
        for name in jobs_to_run
        if name not in row_counts and dependencies[name] <= row_counts.keys()
    ]:
        results = run_concurrently(
            spark, *(partial(manifest.finish, name) for name in ready), at_once=at_once
        )
        row_counts.update(zip(ready, results))
    report = [
        {"job": name, "status": "done", "row_count": row_counts[name]}
        for name in jobs_to_run
    ]
    return create_small_dataframe(
        spark, report, "job string, status string, row_count bigint"
    )


def _get_dependencies(name: str, use_sample: bool) -> set[str]:
    """Return the names of a job's direct and transitive dependencies."""
    input_tables = FEATURE_JOBS[name].reads
    direct_deps = set()
    if "train_targets" in input_tables and name != "compact_targets":
        direct_deps.add("compact_targets")
    if _REQUESTS in input_tables and use_sample:
        direct_deps.add("build_training_sample")
    if name == "geo_client_features":
        direct_deps.add("geo_cell_popularity")
    return direct_deps.union(
        *(_get_dependencies(dependency, use_sample) for dependency in direct_deps)
    )


def _validate_input_tables(
    spark: SparkSession, inputs: InputsOrFolder, tables: set[str]
) -> None:
    load_all(spark, inputs, *sorted(tables - {"inflation"}))
    if "inflation" in tables:
        load_inflation_factors(spark, inputs)


class _RunManifest:
    """The persisted state of a run: its settings and one record per completed job."""

    def __init__(
        self, inputs: Inputs, outputs: Outputs, use_sample: bool, options: dict
    ) -> None:
        self._inputs = inputs
        self._outputs = outputs
        self._use_sample = use_sample
        self._records = Files(outputs.spark, f"{outputs.folder}/_run")

        input_paths = {
            table: inputs.locate(table)
            for job in FEATURE_JOBS.values()
            for table in job.reads
        }
        settings = {"use_sample": use_sample, "inputs": input_paths} | {
            name: str(value) for name, value in options.items()
        }
        start_record = self._recorded(
            "start",
            lambda: {"time": datetime.now(UTC).isoformat(), "settings": settings},
        )
        if start_record["settings"] != settings:
            raise ValueError(
                f"The run in {outputs.folder} was started with other settings: {start_record['settings']}"
            )
        self._options = options | {
            "run_time": datetime.fromisoformat(start_record["time"]),
            "cell_table": outputs.table("geo_cell_popularity").path,
        }

    def finish(self, name: str) -> int:
        """Run a job unless it is already recorded as complete, and return its output row count."""
        row_count = self._recorded(name, partial(self._execute, name))["row_count"]
        _log.info("%s is done, with %d rows", name, row_count)
        return row_count

    def _recorded(self, name: str, create_record: Callable[[], dict]) -> dict:
        if not self._records.names(f"{name}.json"):
            self._records.write_text(f"{name}.json", json.dumps(create_record()))
        return json.loads(self._records.read_text(f"{name}.json"))

    def _execute(self, name: str) -> dict:
        job = FEATURE_JOBS[name]
        job_params = inspect.signature(job.run).parameters
        options = {
            option: value
            for option, value in self._options.items()
            if option in job_params
        }
        job.run(
            self._outputs.spark, self._inputs_for(name), self._outputs.folder, **options
        )
        tables = [
            timestamped_name(f"{name}/{part}", options.get("run_time"))
            for part in job.parts
        ] or [name]
        return {
            "tables": tables,
            "row_count": sum(
                self._outputs.table(table).read().count() for table in tables
            ),
        }

    def _inputs_for(self, name: str) -> Inputs:
        """Return a job's inputs, with upstream job outputs overriding the corresponding raw tables."""
        dependencies = _get_dependencies(name, self._use_sample)
        overrides = {}
        if "compact_targets" in dependencies:
            overrides |= {
                "train_targets": "compact_targets/train",
                "test_targets": "compact_targets/test",
            }
        if "build_training_sample" in dependencies:
            overrides[_REQUESTS] = "build_training_sample"
        return self._inputs.using(
            **{
                raw: self._outputs.table(table).folders()
                for raw, table in overrides.items()
            }
        )
