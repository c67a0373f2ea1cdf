"""The price panel as one lazy plan: raw rows -> long table -> wide panel.

Every query over the panel starts here.  Nothing is materialised: each caller
adds its own operators and Spark plans the whole chain at once (the raw scan
reads only the columns the chain needs).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators import cleaning, reshape, star
from pricepanel.session import release_plan_caches
from pricepanel.sources import tables


@dataclass
class Panel:
    raw: DataFrame
    registry: DataFrame
    outlier_k: float = 3.0

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, outlier_k: float = 3.0) -> "Panel":
        release_plan_caches()
        return cls(tables.price_rows(spark, folder), tables.source_registry(spark, folder), outlier_k)

    @cached_property
    def cleaned(self) -> cleaning.CleanResult:
        return cleaning.clean_long(self.raw, self.registry, self.outlier_k)

    @property
    def long(self) -> DataFrame:
        return self.cleaned.long

    @property
    def flagged_prices(self) -> DataFrame:
        """The long table's keys, prices and flags, without its other columns."""
        return cleaning.flag_outliers(self.cleaned.prices, self.outlier_k)

    @property
    def wide(self) -> DataFrame:
        return self.cleaned.wide

    @property
    def margins(self) -> DataFrame:
        return reshape.margins(self.wide)

    @cached_property
    def dim_state(self) -> DataFrame:
        return star.dim_state(self.wide)

    @cached_property
    def dim_commodity(self) -> DataFrame:
        return star.dim_commodity(self.wide)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.wide)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_price(self.wide, self.dim_state, self.dim_commodity)

    @cached_property
    def view(self) -> DataFrame:
        """The reporting view.  Without stored star tables it needs no ids: it is the wide panel plus calendar fields."""
        return star.with_calendar(self.wide).select(*star.VIEW_COLUMNS)
