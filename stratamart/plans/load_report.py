"""Sequential loading of a layer's tables, with per-table status reporting."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from stratamart.sources.catalog import RowCounts

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLoadResult:
    """The result of loading one table."""

    layer: str
    table: str
    status: str
    rows: RowCounts = RowCounts(0)
    seconds: float = 0.0
    error: str | None = None

    def __str__(self) -> str:
        name = f"{self.layer}.{self.table}"
        counts = f"{self.rows.stored:>13,} rows {self.rows.rejected:>9,} rejected"
        line = f"{name:<26}{self.status:<8}{counts}{self.seconds:>9.1f} s  {self.error or ''}"
        return line.rstrip()


@dataclass
class LoadReport:
    """The per-table results of a run, in load order."""

    loads: list[TableLoadResult] = field(default_factory=list)

    @property
    def seconds(self) -> float:
        """Total duration of all table loads."""
        return sum(result.seconds for result in self.loads)

    def run(
        self, layer: str, tables: Iterable[str], load_table: Callable[[str], RowCounts]
    ) -> None:
        """Load tables in order. On the first error, skip the rest and raise ``LoadFailed``."""
        pending_tables = iter(tables)
        for table in pending_tables:
            start_time = time.monotonic()
            try:
                row_counts = load_table(table)
            except Exception as error:
                seconds = time.monotonic() - start_time
                message = f"{type(error).__name__}: {error}".splitlines()[0]
                self._record(
                    TableLoadResult(
                        layer, table, FAILED, seconds=seconds, error=message
                    )
                )
                for skipped_table in pending_tables:
                    self._record(TableLoadResult(layer, skipped_table, SKIPPED))
                raise LoadFailed(f"{layer}.{table} failed: {message}", self) from error
            self._record(
                TableLoadResult(
                    layer, table, LOADED, row_counts, time.monotonic() - start_time
                )
            )
        logger.info("%s is loaded after %.1f s in total", layer, self.seconds)

    def _record(self, result: TableLoadResult) -> None:
        self.loads.append(result)
        logger.info("%s", result)

    def __str__(self) -> str:
        return "\n".join([*map(str, self.loads), f"total {self.seconds:.1f} s"])


class LoadFailed(RuntimeError):
    """Raised when a table load fails. ``report`` covers the whole run, including skipped tables."""

    def __init__(self, message: str, report: LoadReport):
        super().__init__(message)
        self.report = report
