"""Build scope: the calendar, exempt districts and raw rows that a build uses.

The scope is persisted in the warehouse so that later queries use the same rows and rules.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.calendar import Calendar
from ledgermart.sources import files
from ledgermart.sources.warehouse import RAW, SCREENED, STAGING, Warehouse
from ledgermart.staging.ledger import CALENDAR
from ledgermart.staging.models import MODELLED_TABLES

ACCEPTED, QUARANTINED = "accepted", "quarantine"
MISSING_1995_STATISTICS = "(unemployment_rate_1995 IS NULL OR crimes_1995 IS NULL)"


@dataclass(frozen=True)
class BuildSettings:
    """The warehouse's date range and the districts allowed to have missing 1995 statistics."""

    calendar: Calendar = CALENDAR
    exempt_districts: tuple[int, ...] = (69,)

    @property
    def unexpected_gap(self) -> str:
        """SQL predicate matching non-exempt staged districts with a missing 1995 statistic."""
        exclusions = [
            f"district_id <> {int(district_id)}"
            for district_id in self.exempt_districts
        ]
        return " AND ".join([MISSING_1995_STATISTICS, *exclusions])

    def to_json(self) -> dict:
        date_range = [
            self.calendar.first_day.isoformat(),
            self.calendar.last_day.isoformat(),
        ]
        return {"calendar": date_range, "exempt_districts": list(self.exempt_districts)}

    @classmethod
    def from_json(cls, data: dict) -> "BuildSettings":
        calendar = Calendar(*map(date.fromisoformat, data["calendar"]))
        return cls(calendar, tuple(data["exempt_districts"]))


@dataclass(frozen=True)
class Scope:
    """A build's settings, and whether it reads only the rows that passed screening."""

    screened: bool = False
    settings: BuildSettings = BuildSettings()

    @classmethod
    def of_last_build(cls, warehouse: Warehouse) -> "Scope":
        """Read the last build's scope. A new raw load resets screening but keeps the settings."""
        metadata = (
            files.read_json(warehouse.spark, _views_metadata_path(warehouse)) or {}
        )
        screened = metadata.get("screened", False) and metadata["raw"] == _raw_versions(
            warehouse
        )
        settings_json = metadata.get("settings")
        return cls(
            screened,
            (
                BuildSettings.from_json(settings_json)
                if settings_json
                else BuildSettings()
            ),
        )

    def record(self, warehouse: Warehouse) -> None:
        """Persist this scope and the current raw table versions for ``of_last_build``."""
        metadata = self.to_json() | {"raw": _raw_versions(warehouse)}
        files.write_json(warehouse.spark, _views_metadata_path(warehouse), metadata)

    def to_json(self) -> dict:
        return {"screened": self.screened, "settings": self.settings.to_json()}

    def raw_table(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Return the rows of a raw table that are in scope."""
        if self.screened and name in MODELLED_TABLES:
            return read_accepted_rows(warehouse, name)
        return warehouse.table(RAW, name)


def read_accepted_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the accepted rows of a screened table, with only the raw columns."""
    screened_df = warehouse.table(SCREENED, name)
    return screened_df.filter(F.col("verdict") == ACCEPTED).drop("outcome", "verdict")


def _raw_versions(warehouse: Warehouse) -> dict[str, str | None]:
    return {name: warehouse.version(RAW, name) for name in MODELLED_TABLES}


def _views_metadata_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/{STAGING}/views.json"
