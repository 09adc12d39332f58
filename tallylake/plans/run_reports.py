"""Per-tenant run metrics reported by each job."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row

from tallylake.session import collect_at_most

# Reports group by country or topic. Both map to lake directories, so their cardinality is low.
_MAX_REPORT_LINES = 1_000_000


@dataclass(frozen=True)
class LayerReport:
    """Row counts for a Bronze or Silver job: total read, and written per country."""

    rows_read: int = 0
    rows_by_country: dict[str, int] = field(default_factory=dict)

    @property
    def rows_written(self) -> int:
        return sum(self.rows_by_country.values())


@dataclass(frozen=True)
class RawReport:
    """Counts of accepted messages per topic and rejected messages per reason."""

    accepted: dict[str, int]
    rejected: dict[str, int]


@dataclass(frozen=True)
class GoldReport:
    """Row counts per published view, plus summary inventory metrics."""

    rows_by_view: dict[str, int] = field(default_factory=dict)
    critical_positions: int = 0
    overstock_groups: int = 0
    total_quantity: int = 0


@dataclass(frozen=True)
class RefreshReport:
    bronze: LayerReport
    silver: LayerReport
    gold: GoldReport


def counts(df: DataFrame, *columns: Column | str) -> list[Row]:
    """Collect row counts grouped by low-cardinality columns for a report."""
    return collect_at_most(
        df.groupBy(*columns).count(), _MAX_REPORT_LINES, "lines in a report"
    )
