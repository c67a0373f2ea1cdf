"""Reports over the price panel, each a function of (spark, data folder).

The data folder holds the ``price_rows`` and ``source_registry`` tables.  Each
function builds the panel plan from the raw rows and adds its own operators;
nothing is collected except small reduced tables where an operator needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators import (
    audits, changes, cleaning, contracts, describe, dynamics, power, ranktests, regression, reshape, resampling,
)
from pricepanel.plans.panel import Panel
from pricepanel.session import ensure_workers_import, persist_for_plan
from pricepanel.sources import tables

# Commodity whose price changes are tested against all others.
INTERVENED_COMMODITIES = ["Onion (Red)"]
# Commodity tested pairwise on its own.
POSTHOC_COMMODITY = "Onion (Red)"


def _panel(spark: SparkSession, folder: str) -> Panel:
    return Panel.from_folder(spark, folder)


# ------------------------------------------------------------ cleaning steps

def flagship_state_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Which states have the highest median retail markup over wholesale?"""
    return describe.summary_by_state(_panel(spark, folder).wide)


def clean_long(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder).long


def clean_long_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the cleaning step set aside, with the rules each breaks."""
    return _panel(spark, folder).cleaned.quarantine.drop("_registered")


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_keep_first(tables.price_rows(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.parse_dates(tables.price_rows(spark, folder))[0]


def coerce_price(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.coerce_price(tables.price_rows(spark, folder))[0]


def flag_missing(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder).cleaned.deduped.select("date", "state", "commodity", "market", "price", "price_missing")


def flag_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.flag_outliers(_panel(spark, folder).cleaned.prices, keep_quartiles=True).select(
        "date", "state", "commodity", "market", "price", "q1", "q3", "price_outlier")


def normalize_units(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder).cleaned.deduped.select("date", "state", "commodity", "market", "price", "price_normalized")


def pivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder).wide


def margin(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder).wide.select("state", "commodity", "date", "margin_pct")


def raw_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.raw_quarantine(tables.price_rows(spark, folder), tables.source_registry(spark, folder))


# ----------------------------------------------------------------- contracts

def validate_raw(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.validate_raw(tables.price_rows(spark, folder), tables.source_registry(spark, folder))


def validate_long(spark: SparkSession, folder: str) -> DataFrame:
    p = _panel(spark, folder)
    return contracts.validate_long(p.long, p.registry)


def validate_wide(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.validate_wide(_panel(spark, folder).wide)


def validate_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.duplicate_keys(tables.price_rows(spark, folder), ["date", "state", "commodity", "market"])


def schema_conformance(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.schema_conformance(tables.price_rows(spark, folder))


# ------------------------------------------------------------------- quality

def quality_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return describe.quality_by_group(_panel(spark, folder).flagged_prices)


def quality_long(spark: SparkSession, folder: str) -> DataFrame:
    return describe.quality_long(_panel(spark, folder).flagged_prices)


def quality_wide(spark: SparkSession, folder: str) -> DataFrame:
    return describe.quality_wide(_panel(spark, folder).wide)


def approx_quality_long(spark: SparkSession, folder: str) -> DataFrame:
    return describe.quality_long(_panel(spark, folder).long, approx_rsd=0.005)


# ---------------------------------------------------------------- summaries

def summary_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return describe.summary_by_state(_panel(spark, folder).wide)


def summary_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return describe.summary_by_commodity(_panel(spark, folder).wide)


def overall_summary(spark: SparkSession, folder: str) -> DataFrame:
    return describe.overall_summary(_panel(spark, folder).wide)


def price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return describe.price_correlation(_panel(spark, folder).wide)


def shape_moments(spark: SparkSession, folder: str) -> DataFrame:
    return describe.shape_moments(_panel(spark, folder).wide)


def cell_medians(spark: SparkSession, folder: str) -> DataFrame:
    return describe.cell_medians(_panel(spark, folder).wide)


def median_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return describe.median_matrix(describe.cell_medians(_panel(spark, folder).wide))


def weighted_state_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return describe.weighted_state_ranking(describe.cell_medians(_panel(spark, folder).wide))


def percentile_cap(spark: SparkSession, folder: str) -> DataFrame:
    return describe.percentile_cap(describe.cell_medians(_panel(spark, folder).wide))


def boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    return describe.boxplot_stats(_panel(spark, folder).wide)


def margin_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return describe.margin_histogram(_panel(spark, folder).wide)


def cross_state_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    return describe.cross_state_dispersion(_panel(spark, folder).wide)


def approx_summary_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return describe.approx_summary_by(_panel(spark, folder).wide, "state")


def approx_cell_medians(spark: SparkSession, folder: str) -> DataFrame:
    return describe.approx_cell_medians(_panel(spark, folder).wide)


def approx_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    return describe.approx_outlier_fences(persist_for_plan(_panel(spark, folder).cleaned.deduped))


# ------------------------------------------------------------------- audits

def state_month_margin_trend(spark: SparkSession, folder: str) -> DataFrame:
    return audits.state_month_trend(_panel(spark, folder).wide)


def convergence_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Do wholesale prices converge across states over time?"""
    return dynamics.convergence_trend(describe.cross_state_dispersion(_panel(spark, folder).wide))


def shock_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Does price dispersion between states widen around supply shocks?"""
    return dynamics.shock_event_study(_panel(spark, folder).wide)


def price_pass_through(spark: SparkSession, folder: str) -> DataFrame:
    """How much of a wholesale price rise, and of a fall, reaches consumers?"""
    return dynamics.price_pass_through(_panel(spark, folder).wide)


def markup_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """When did a state's retail markup shift to another level?"""
    return dynamics.markup_breaks(audits.state_month_trend(_panel(spark, folder).wide))


def premium_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which commodities drive a state's markup premium?"""
    return dynamics.premium_drivers(_panel(spark, folder).wide)


def commodity_state_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return audits.coverage(_panel(spark, folder).wide)


def misplaced_decimals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.misplaced_decimals(_panel(spark, folder).cleaned.deduped)


def transform_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    return audits.row_accounting(_panel(spark, folder).cleaned)


def state_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    ensure_workers_import(spark)
    return audits.state_name_variants(tables.price_rows(spark, folder))


# ------------------------------------------------------------ series and ranks

def pct_change(spark: SparkSession, folder: str) -> DataFrame:
    return changes.pct_change(_panel(spark, folder).wide)


def volatility_test(spark: SparkSession, folder: str) -> DataFrame:
    return changes.volatility_test(_panel(spark, folder).wide, INTERVENED_COMMODITIES)


def mid_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return ranktests.mid_ranks(_panel(spark, folder).wide)


def levene_test(spark: SparkSession, folder: str) -> DataFrame:
    return ranktests.levene_test(_panel(spark, folder).wide)


def kruskal_wallis(spark: SparkSession, folder: str) -> DataFrame:
    kw = ranktests.kruskal_wallis(_panel(spark, folder).wide)
    return kw.orderBy(F.col("epsilon_squared").desc_nulls_last(), F.col("commodity"))


def rank_effect_size(spark: SparkSession, folder: str) -> DataFrame:
    return ranktests.kruskal_wallis(_panel(spark, folder).wide).select("commodity", "n", "k_states", "epsilon_squared")


def bh_correction(spark: SparkSession, folder: str) -> DataFrame:
    return ranktests.kruskal_wallis(_panel(spark, folder).wide).select(
        "commodity", "p_value", "p_value_bh", "significant_bh")


def group_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ranktests.group_pairs(_panel(spark, folder).wide)


def top_significant(spark: SparkSession, folder: str) -> DataFrame:
    return ranktests.top_significant(ranktests.kruskal_wallis(_panel(spark, folder).wide))


def pairwise_mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    res = ranktests.pairwise_mann_whitney(_panel(spark, folder).wide, [POSTHOC_COMMODITY])
    return res.drop("commodity").orderBy(F.abs("median_diff").desc(), "state_a", "state_b")


def pairwise_all_commodities(spark: SparkSession, folder: str) -> DataFrame:
    return ranktests.pairwise_mann_whitney(_panel(spark, folder).wide)


def top3_posthoc(spark: SparkSession, folder: str) -> DataFrame:
    wide = _panel(spark, folder).wide
    top = ranktests.top_significant(ranktests.kruskal_wallis(wide))
    return ranktests.pairwise_mann_whitney(wide, top)


# ------------------------------------------------------------------- power

def achieved_power(spark: SparkSession, folder: str) -> DataFrame:
    return power.achieved_power(ranktests.kruskal_wallis(_panel(spark, folder).wide))


def min_detectable_effect(spark: SparkSession, folder: str) -> DataFrame:
    return power.min_detectable_effect(_panel(spark, folder).wide)


def kruskal_power_table(spark: SparkSession, folder: str) -> DataFrame:
    return power.kruskal_power_table(_panel(spark, folder).wide).orderBy(F.col("epsilon_squared").desc_nulls_last(), F.col("commodity"))


# -------------------------------------------------------------- regression

def fixed_effects_ols(spark: SparkSession, folder: str) -> DataFrame:
    return regression.fixed_effects_ols(_panel(spark, folder).wide)


def state_effects(spark: SparkSession, folder: str) -> DataFrame:
    return regression.state_effects(regression.fixed_effects_ols(_panel(spark, folder).wide))


def model_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return regression.model_diagnostics(_panel(spark, folder).wide)


def state_vif(spark: SparkSession, folder: str) -> DataFrame:
    return regression.state_vif(_panel(spark, folder).wide)


def effect_extremes(spark: SparkSession, folder: str) -> DataFrame:
    effects = regression.state_effects(regression.fixed_effects_ols(_panel(spark, folder).wide))
    return regression.effect_extremes(effects)


# --------------------------------------------------------------- resampling

def seeded_sample(spark: SparkSession, folder: str) -> DataFrame:
    return resampling.complete_pairs_sample(_panel(spark, folder).wide, 20000, 42)


def bootstrap_median(spark: SparkSession, folder: str) -> DataFrame:
    return resampling.bootstrap_median(_panel(spark, folder).wide, 500, 42)


def shapiro_wilk(spark: SparkSession, folder: str) -> DataFrame:
    return resampling.shapiro_wilk(_panel(spark, folder).wide, 5000, 42)


def outlier_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return resampling.outlier_sensitivity(*_panel(spark, folder).cleaned.tables)
