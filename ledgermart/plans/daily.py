"""The daily job: load a delivery, then build and test the warehouse layer by layer."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from ledgermart.bank import load_code_book
from ledgermart.marts import star
from ledgermart.plans import ingest
from ledgermart.plans.layers import Layers
from ledgermart.plans.runs import (
    FAILED,
    SKIPPED,
    SUCCESS,
    RunLog,
    StepResult,
    step_table,
)
from ledgermart.quality import screening, suites
from ledgermart.quality.data_tests import FAIL, PASS, DataTest, count_failures
from ledgermart.quality.trial import StagingDryRunResult, dry_run_staging
from ledgermart.quality.user_tests import UserTest, count_violations
from ledgermart.session import balanced_scan_splits
from ledgermart.sources.delivery import Delivery
from ledgermart.sources.lookups import LOOKUP_TABLES
from ledgermart.sources.tables import RAW_COLUMNS, create_small_table
from ledgermart.sources.warehouse import MARTS, RAW, SCREENED, SEEDS, Warehouse
from ledgermart.staging.codes import CodeBook, DuplicateCodesError
from ledgermart.staging.models import MODELLED_TABLES
from ledgermart.staging.scope import BuildSettings, Scope

logger = logging.getLogger(__name__)

# Name of the quality gate step for each layer.
QUALITY_GATES = {
    "raw": "test_raw_data",
    "staging": "test_staging",
    "warehouse": "test_warehouse",
}

# Output tables of each step. A step counts as complete only while its outputs are unchanged.
_STEP_OUTPUTS = {
    "load_raw_data": [
        *((RAW, n) for n in RAW_COLUMNS),
        *((SCREENED, n) for n in MODELLED_TABLES),
    ],
    "load_reference_seeds": [(SEEDS, name) for name in LOOKUP_TABLES.values()],
    "build_warehouse": [(MARTS, name) for name in star.MART_KEYS],
}


@dataclass(frozen=True)
class StepOutcome:
    """A step's failure counts by cause and the number of rows it published."""

    failures: Mapping[str, int] = field(default_factory=dict)
    row_count: int | None = None


@dataclass
class _LoadState:
    """The load outcome and standard test results cached so far for a delivery.

    Valid only while ``files``, ``scope`` and the table ``versions`` are unchanged.
    """

    files: dict | None = None
    scope: Scope | None = None
    versions: list[str | None] | None = None
    outcome: StepOutcome | None = None
    raw_failures: dict[DataTest, int] | None = None
    trial: StagingDryRunResult | None = None


class DailyBuild:
    """A run of the daily job. A failed step stops the run and leaves downstream layers unchanged.

    With ``screen``, rows that would fail a standard test are quarantined during the load. A step
    that raises is retried up to ``retries`` times. Failed quality gates are not retried, since the
    data will not change.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        delivery: Delivery,
        screen: bool = False,
        retries: int = 2,
        retry_delay_seconds: float = 0,
        settings: BuildSettings = BuildSettings(),
        user_tests: Sequence[UserTest] = (),
    ):
        if len({test.name for test in user_tests}) < len(user_tests):
            raise ValueError("Every user test needs a name of its own.")
        self.warehouse = warehouse
        self.delivery = delivery
        self.retries = retries
        self.retry_delay_seconds = retry_delay_seconds
        self.scope = Scope(screen, settings)
        self.user_tests = user_tests
        self.layers = Layers(warehouse, self.scope)
        self.steps: dict[str, Callable[[], StepOutcome]] = {
            "load_raw_data": self._load_raw_data,
            QUALITY_GATES["raw"]: lambda: self._gate("raw"),
            "load_reference_seeds": self._load_lookups,
            "build_staging": self._build_staging,
            QUALITY_GATES["staging"]: lambda: self._gate("staging"),
            "build_warehouse": self._build_marts,
            QUALITY_GATES["warehouse"]: lambda: self._gate("warehouse"),
        }
        self._suites = suites.standard_suites(settings)
        self._load = _LoadState()
        self._violations: dict[str, int] = {}

    def run(self, resume: bool = False, after: "DailyBuild | None" = None) -> DataFrame:
        """Run the steps and return a report with one row per step.

        With ``resume``, continue from where the last run was interrupted, provided it had the same
        files, settings and tests. Once retries are exhausted, the error is recorded and re-raised.

        Pass a previous build as ``after`` to reuse its load and its standard raw and staging test
        results, unless a file, setting or loaded table has changed. User tests always run.
        """
        self.layers.clear()
        run_log = RunLog(self.warehouse, self._inputs(), _STEP_OUTPUTS)
        results = run_log.finished_before() if resume else []
        run_log.save_progress(results)
        passed_steps = {result.step for result in results}
        self._violations = {
            test.name: 0
            for test in self.user_tests
            if QUALITY_GATES[test.layer] in passed_steps
        }
        self._load, error = (
            self._load_to_go_on_from(after, run_log.inputs["delivery"]),
            None,
        )
        for step_no, step in list(enumerate(self.steps, 1))[len(results) :]:
            if results and results[-1].status != SUCCESS:
                results.append(StepResult(step_no, step, SKIPPED))
                continue
            started_at = datetime.now(UTC).isoformat()
            try:
                with balanced_scan_splits(self.warehouse.spark):
                    outcome = self._attempt(step)
            except DuplicateCodesError as exc:
                outcome = StepOutcome(
                    {f"repeated code {' '.join(code)}": 1 for code in exc.codes}
                )
            except Exception as exc:
                error, outcome = exc, StepOutcome({type(exc).__name__: 1})
            results.append(_build_step_result(step_no, step, started_at, outcome))
            run_log.save_progress(results)
            logger.info(
                "Run %d, %s: %s", run_log.run_no, step, results[-1].detail or SUCCESS
            )
        run_log.close(results, cut_off=error is not None)
        if error:
            raise error
        return step_table(self.warehouse.spark, results).drop("started_at", "detail")

    def user_test_report(self) -> DataFrame:
        """Return ``(test_name, gate, failures, status)`` for each user test in the last ``run``."""
        rows = []
        for test in self.user_tests:
            failures = self._violations.get(test.name)
            status = SKIPPED.upper() if failures is None else FAIL if failures else PASS
            rows.append((test.name, QUALITY_GATES[test.layer], failures, status))
        schema = "test_name string, gate string, failures bigint, status string"
        return create_small_table(self.warehouse.spark, rows, schema)

    def _inputs(self) -> dict:
        return {
            "delivery": self.delivery.fingerprint(),
            "scope": self.scope.to_json(),
            "user_tests": [test.name for test in self.user_tests],
        }

    def _load_to_go_on_from(
        self, previous_build: "DailyBuild | None", fingerprint: dict
    ) -> _LoadState:
        state = previous_build._load if previous_build else _LoadState()
        if (state.files, state.scope) == (
            fingerprint,
            self.scope,
        ) and state.versions == self._versions():
            return state
        return _LoadState(fingerprint, self.scope)

    def _versions(self) -> list[str | None]:
        return [
            self.warehouse.version(*table) for table in _STEP_OUTPUTS["load_raw_data"]
        ]

    def _attempt(self, step: str) -> StepOutcome:
        for _ in range(self.retries):
            try:
                return self.steps[step]()
            except DuplicateCodesError:
                raise
            except Exception:
                logger.warning(
                    "Step %s raised an error and is tried again", step, exc_info=True
                )
                self.layers.clear()
                time.sleep(self.retry_delay_seconds)
        return self.steps[step]()

    def _load_raw_data(self) -> StepOutcome:
        if self._load.outcome:
            return self._load.outcome
        manifest = self.delivery.manifest()
        # Fail on unlisted tables, or the build would use stale data from an earlier delivery.
        if missing_tables := [name for name in RAW_COLUMNS if name not in manifest]:
            return StepOutcome(
                {f"the manifest lacks {name}": 1 for name in missing_tables}
            )
        loaded_tables = ingest.load_tables(self.warehouse, self.delivery)
        counts = {name: self.warehouse.row_count(RAW, name) for name in loaded_tables}
        mismatches = {
            f"{name} has {counts[name]} rows instead of {expected_count}": 1
            for name, expected_count in manifest.items()
            if counts[name] != expected_count
        }
        if mismatches:
            return StepOutcome(mismatches)
        if self.scope.screened:
            raw_tables = {f"raw_{name}": df for name, df in loaded_tables.items()}
            codes = CodeBook.from_lists(self.delivery.read_lookup)
            screening.screen(self.warehouse, raw_tables, codes, self.scope.settings)
        self.scope.record(self.warehouse)
        self._load.versions = self._versions()
        self._load.outcome = StepOutcome(row_count=sum(counts.values()))
        return self._load.outcome

    def _load_lookups(self) -> StepOutcome:
        return StepOutcome(row_count=ingest.load_lookups(self.warehouse, self.delivery))

    def _build_staging(self) -> StepOutcome:
        # Views are evaluated lazily, so validate their casts with a dry run before publishing.
        dry_run = self._load.trial or dry_run_staging(
            self.layers, self._suites["staging"]
        )
        self._load.trial = dry_run
        if dry_run.unreadable:
            return StepOutcome(
                {f"unreadable {name}": n for name, n in dry_run.unreadable.items()}
            )
        self.layers.publish_staging()
        return StepOutcome(row_count=sum(dry_run.row_counts.values()))

    def _build_marts(self) -> StepOutcome:
        views = self.layers.publish_staging()
        codes = load_code_book(self.warehouse)
        star.store_star(self.warehouse, views, codes, self.scope.settings.calendar)
        return StepOutcome(
            row_count=sum(self.warehouse.row_count(MARTS, n) for n in star.MART_KEYS)
        )

    def _gate(self, layer: str) -> StepOutcome:
        """Run the standard and user tests for a layer."""
        standard_failures = self._standard_failures(layer)
        user_tests = [test for test in self.user_tests if test.layer == layer]
        violations = count_violations(self.warehouse.spark, user_tests, self.layers)
        self._violations |= violations
        failures = {_describe(test): count for test, count in standard_failures.items()}
        return StepOutcome(
            failures | {name: count for name, count in violations.items() if count}
        )

    def _standard_failures(self, layer: str) -> dict[DataTest, int]:
        """Return the failure counts for a layer's standard tests.

        Raw and staging tests run once per load, the latter as part of the staging dry run.
        """
        state = self._load
        if layer == "raw":
            if state.raw_failures is None:
                state.raw_failures = count_failures(self._suites[layer], self.layers)
            return state.raw_failures
        if layer == "staging" and state.trial:
            return state.trial.failures
        row_counts = state.trial.row_counts if state.trial else None
        return count_failures(self._suites[layer], self.layers, row_counts)


def _describe(test: DataTest) -> str:
    return f"{test.name} {test.table}.{test.column}"


def _build_step_result(
    step_no: int, step: str, started_at: str, outcome: StepOutcome
) -> StepResult:
    if not outcome.failures:
        return StepResult(step_no, step, SUCCESS, 0, outcome.row_count, started_at)
    detail = "; ".join(
        f"{cause} ({count})" for cause, count in sorted(outcome.failures.items())
    )
    failures = sum(outcome.failures.values())
    return StepResult(step_no, step, FAILED, failures, None, started_at, detail)
