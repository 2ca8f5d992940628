"""Lazy access to the raw tables, staging views and marts of an existing warehouse."""

from pyspark.sql import DataFrame

from ledgermart.marts.star import read_mart
from ledgermart.sources.warehouse import Warehouse, publish_view
from ledgermart.staging.models import MODELLED_TABLES, stage
from ledgermart.staging.scope import Scope


class Layers(dict[str, DataFrame]):
    """A warehouse's raw tables, staging views and marts, keyed by name and loaded on first access.

    Raw tables are restricted to the rows in ``scope``. With ``strict``, a view fails on a value it
    cannot cast; otherwise the value becomes null, which tests can count.
    """

    def __init__(
        self, warehouse: Warehouse, scope: Scope = Scope(), strict: bool = True
    ):
        super().__init__()
        self.warehouse = warehouse
        self.scope = scope
        self.strict = strict

    @classmethod
    def as_built(cls, warehouse: Warehouse, strict: bool = True) -> "Layers":
        """Open the layers with the last build's scope. Screening applies only until the next load."""
        return cls(warehouse, Scope.of_last_build(warehouse), strict)

    def __missing__(self, name: str) -> DataFrame:
        layer, _, source = name.partition("_")
        if layer == "raw":
            self[name] = self.scope.raw_table(self.warehouse, source)
        elif layer == "stg":
            self[name] = stage(source, self[f"raw_{source}"], self.strict)
        else:
            self[name] = read_mart(self.warehouse, name)
        return self[name]

    def publish_staging(self) -> dict[str, DataFrame]:
        """Register the three staging views in the current session and return them."""
        views = {f"stg_{name}": self[f"stg_{name}"] for name in MODELLED_TABLES}
        for name, view in views.items():
            publish_view(name, view)
        return views
