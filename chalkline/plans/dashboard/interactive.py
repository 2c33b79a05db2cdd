"""Query the dashboard panels with ad hoc filters instead of saved ones."""

from typing import Self

from pyspark.sql import DataFrame

from chalkline.plans.dashboard.kpis import (
    format_kpis,
    aggregate_kpi_metrics,
    format_kpi_tiles,
)
from chalkline.plans.dashboard.panels import (
    DETAIL_COLUMNS,
    MARKER_COLUMNS,
    with_marker_style,
)
from chalkline.plans.dashboard.selection import (
    SidebarFilter,
    filter_with_coordinates,
    build_sidebar_choices,
)


class Dashboard:
    """Serves interactive queries over ``dashboard_schools``. Use as a context manager to cache the data."""

    def __init__(self, schools: DataFrame):
        self._schools = filter_with_coordinates(schools)

    def __enter__(self) -> Self:
        self._schools.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._schools.unpersist()

    def choices(self) -> DataFrame:
        """Return the options for the sidebar filters."""
        return build_sidebar_choices(self._schools)

    def kpis(self, sidebar_filter: SidebarFilter) -> DataFrame:
        """Return a single row of KPIs for the selected schools."""
        return format_kpis(
            aggregate_kpi_metrics(sidebar_filter.apply(self._schools), keys=[]), keys=[]
        )

    def tiles(self, sidebar_filter: SidebarFilter) -> DataFrame:
        """Return the display text for the four KPI tiles."""
        return format_kpi_tiles(self.kpis(sidebar_filter), keys=[])

    def map_layer(self, sidebar_filter: SidebarFilter) -> DataFrame:
        """Return one map marker per selected school."""
        return with_marker_style(sidebar_filter.apply(self._schools)).select(
            MARKER_COLUMNS
        )

    def detail_table(self, sidebar_filter: SidebarFilter) -> DataFrame:
        """Return one detail row per selected school."""
        return sidebar_filter.apply(self._schools).select(DETAIL_COLUMNS)
