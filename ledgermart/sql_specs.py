"""Reference SQL that defines each query's expected result for the tests.

The statements are in the ``sql`` directory next to each query's code. They run on DuckDB against
views of the input tables and are not optimized for scale. A statement may select from another by
name and may call the macros in ``functions/sql``, where ``$1`` is a placeholder for a column.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_CALL_PATTERN = re.compile(r"\b(\w+)\((\w+)\)")
_COMMENT_PATTERN = re.compile(r"^\s*--.*\n", re.MULTILINE)

# Statements with this marker read the raw tables as they are after loading: empty strings are null.
_AFTER_LOADING_MARKER = "-- After loading."
_RAW_TABLE_PATTERN = re.compile(r"\bFROM (raw_(?:trans|account|district))\b")


class SqlSpecs:
    """Registry of the SQL statements in this package and any additional directories."""

    def __init__(self, *extra_dirs: Path):
        paths = [
            path
            for directory in (_PACKAGE_DIR, *extra_dirs)
            for path in directory.rglob("*.sql")
        ]
        self._files = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a self-contained statement with all of its dependencies prepended as CTEs."""
        ctes = [
            f"{cte_name} AS (\n{self._expand(self._text(cte_name))}\n)"
            for cte_name in self._needs(name)
        ]
        query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
        if _AFTER_LOADING_MARKER in self._files[name]:
            return _RAW_TABLE_PATTERN.sub(
                r"FROM (SELECT nullif(COLUMNS(*), '') FROM \1)", query
            )
        return query

    def _text(self, name: str) -> str:
        return _COMMENT_PATTERN.sub("", self._files[name]).strip()

    def _needs(self, name: str) -> list[str]:
        sources = [
            source
            for source in _SOURCE_TABLE_PATTERN.findall(self._text(name))
            if source in self
        ]
        return [
            *dict.fromkeys(
                dependency for source in sources for dependency in self._needs(source)
            ),
            name,
        ]

    def _expand(self, sql: str) -> str:
        def expand_macro(match: re.Match) -> str:
            macro, column = match.groups()
            if macro not in self:
                return match.group()
            return f"({self._expand(self._text(macro).replace('$1', column))})"

        return _CALL_PATTERN.sub(expand_macro, sql)
