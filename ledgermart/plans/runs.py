"""Build run logging: a journal for resuming runs, an audit table and alerts."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.marts.star import FACT_TABLE
from ledgermart.sources import files
from ledgermart.sources.tables import create_small_table
from ledgermart.sources.warehouse import AUDIT, MARTS, Warehouse

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"

BUILD_STEPS = "build_steps"
ALERTS = "alerts"


@dataclass(frozen=True)
class StepResult:
    """The result of one build step. ``started_at`` is in ISO format; ``detail`` describes any failure."""

    step_no: int
    step: str
    status: str
    failures: int | None = None
    row_count: int | None = None
    started_at: str | None = None
    detail: str | None = None


def step_table(spark: SparkSession, results: Sequence[StepResult]) -> DataFrame:
    """Convert step results to a DataFrame."""
    schema = (
        "step_no int, step string, status string, failures bigint, row_count bigint, "
        "started_at string, detail string"
    )
    steps = create_small_table(spark, map(astuple, results), schema)
    return steps.withColumn("started_at", F.col("started_at").cast("timestamp"))


class RunLog:
    """The log of a single run, which is assigned the warehouse's next run number.

    ``inputs`` describes the run's inputs, and ``outputs`` maps each step to the tables it writes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        inputs: dict,
        outputs: Mapping[str, Sequence[tuple[str, str]]],
    ):
        self.warehouse = warehouse
        self.inputs = inputs
        self.outputs = outputs
        self._left_behind: dict[str, list[str | None]] = {}
        self._folder = f"{warehouse.root}/{AUDIT}/journal"
        journal_files = files.list_names(warehouse.spark, self._folder)
        self.run_no = 1 + max(
            (int(name.partition(".")[0]) for name in journal_files), default=0
        )

    def finished_before(self) -> list[StepResult]:
        """Return the completed steps that can be skipped when resuming an interrupted run.

        The list is empty if the previous run had different inputs or ended, even at a failed
        quality gate. It stops at the first step whose output tables have since been modified.
        """
        journal = files.read_json(
            self.warehouse.spark, self._journal_path(self.run_no - 1)
        )
        if journal is None or journal["inputs"] != self.inputs or journal["ended"]:
            return []

        def is_reusable(result: StepResult) -> bool:
            recorded_versions = journal["versions"][result.step]
            return result.status == SUCCESS and recorded_versions == self._versions(
                result.step
            )

        return list(
            takewhile(is_reusable, (StepResult(**step) for step in journal["steps"]))
        )

    def save_progress(self, results: Sequence[StepResult], ended: bool = False) -> None:
        """Write the journal. A step is recorded only after all of its writes have completed."""
        for step in {result.step for result in results} - set(self._left_behind):
            self._left_behind[step] = self._versions(step)
        journal = {
            "inputs": self.inputs,
            "steps": [asdict(result) for result in results],
            "versions": self._left_behind,
            "ended": ended,
        }
        files.write_json(self.warehouse.spark, self._journal_path(self.run_no), journal)

    def close(self, results: Sequence[StepResult], cut_off: bool) -> None:
        """Append the run's steps to the audit table, and record an alert if any step failed.

        Only a run that was interrupted by an error (``cut_off``) can be resumed afterwards.
        """
        warehouse = self.warehouse
        fact_row_count = (
            warehouse.row_count(MARTS, FACT_TABLE)
            if warehouse.exists(MARTS, FACT_TABLE)
            else None
        )
        steps = step_table(warehouse.spark, results).coalesce(1)
        steps = steps.select(F.lit(self.run_no).alias("run_no"), "*")
        audit_df = steps.select(
            *steps.drop("started_at", "detail").columns,
            F.lit(fact_row_count).cast("bigint").alias("fact_rows_after"),
            "started_at",
        )
        warehouse.append(AUDIT, BUILD_STEPS, audit_df)
        if any(result.status == FAILED for result in results):
            alert_df = steps.filter(F.col("status") == FAILED).drop(
                "status", "row_count"
            )
            warehouse.append(AUDIT, ALERTS, alert_df)
        self.save_progress(results, ended=not cut_off)

    def _versions(self, step: str) -> list[str | None]:
        return [self.warehouse.version(*table) for table in self.outputs.get(step, ())]

    def _journal_path(self, run_no: int) -> str:
        return f"{self._folder}/{run_no:06d}.json"
