"""The transform job and the analysis outputs written from it.

``transform_prices`` turns the raw table into validated long and wide stage
tables (each published only after its contract check shows no failures), a
quality report and run events.  The other functions write and read back the
job's outputs: stage tables, post-hoc CSV exports and JSON documents.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepanel.functions.text import slug
from pricepanel.operators import audits, changes, cleaning, contracts, describe, power, ranktests, regression, resampling
from pricepanel.plans.panel import Panel
from pricepanel.session import new_run_dir, persist_for_plan
from pricepanel.sources import archives, lineage_log, stages, tables
from pricepanel.sources.panel_store import PanelStore

# Commodities whose price changes are tested against all others.
INTERVENED_COMMODITIES = ["Onion (Red)"]


def quality_report(long_df: DataFrame, wide: DataFrame) -> DataFrame:
    """One-row quality document: per-group rows and whole-table figures."""
    groups = describe.quality_by_group(long_df).agg(
        F.sort_array(F.collect_list(F.struct(*describe.quality_by_group(long_df).columns))).alias("by_group"))
    return (groups.crossJoin(describe.quality_long(long_df).select(F.struct("*").alias("long")))
            .crossJoin(describe.quality_wide(wide).select(F.struct("*").alias("wide"))))


def run_transform(spark: SparkSession, raw: DataFrame, registry: DataFrame, out_dir: str,
                  job_name: str = "clean_prices", fail_after_long: bool = False, log_path: str | None = None) -> DataFrame:
    """Raw -> long and wide stage tables under ``out_dir``; returns the published wide table.

    ``fail_after_long`` stops the job after the long table is written (used to
    check that a stopped run leaves nothing visible)."""
    contracts.require_schema(raw)
    panel = Panel(raw, registry)
    long_df, wide = panel.cleaned.tables

    def write() -> None:
        contracts.raise_on_failures(contracts.validate_long(long_df, registry), "long")
        long_version = stages.publish(long_df, f"{out_dir}/prices_long.staged")
        if fail_after_long:
            raise RuntimeError("transform stopped after writing the long table")
        contracts.raise_on_failures(contracts.validate_wide(wide), "wide")
        wide_version = stages.publish(wide, f"{out_dir}/prices_wide.staged")
        # All tables are complete: make them visible together.
        stages.publish(panel.cleaned.quarantine.drop("_registered"), f"{out_dir}/raw_quarantine")
        audits.row_accounting(panel.cleaned).coalesce(1).write.mode("overwrite").json(f"{out_dir}/row_accounting")
        stages.point(spark, f"{out_dir}/prices_long", f"{out_dir}/prices_long.staged", long_version)
        stages.point(spark, f"{out_dir}/prices_wide", f"{out_dir}/prices_wide.staged", wide_version)
        quality_report(long_df, wide).coalesce(1).write.mode("overwrite").json(f"{out_dir}/quality_report")

    lineage_log.audited(spark, job_name, {"raw_prices": raw}, {"prices_long": long_df, "prices_wide": wide}, write, log_path)
    return stages.read_published(spark, f"{out_dir}/prices_wide")


def transform_prices(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole transform job over a data folder's raw table."""
    out = out_dir or new_run_dir(spark, "transform")
    return run_transform(spark, tables.price_rows(spark, folder), tables.source_registry(spark, folder), out)


def parquet_stage_io(spark: SparkSession, folder: str, stage_dir: str | None = None) -> DataFrame:
    """Write the long table to a stage folder (replacing it) and read it back."""
    path = stage_dir or new_run_dir(spark, "stage-long")
    return stages.write_overwrite(Panel.from_folder(spark, folder).long, path)


def audited_write(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide table as job clean_prices and return the two run events it appended."""
    out = out_dir or new_run_dir(spark, "audited")
    panel = Panel.from_folder(spark, folder)
    run_id = lineage_log.audited(spark, "clean_prices", {"raw_prices": panel.raw}, {"prices_long": panel.long, "prices_wide": panel.wide},
                                 lambda: stages.publish(panel.wide, f"{out}/prices_wide"))
    return lineage_log.read_events(spark).where(F.col("run_id") == run_id)


def export_posthoc_csv(pairs: DataFrame, out_dir: str) -> DataFrame:
    """One CSV folder per commodity (``posthoc_<slug>``), header included; returns the rows read back."""
    spark, columns = pairs.sparkSession, ["commodity", "state_a", "state_b", "median_diff", "U_statistic", "p_value", "p_value_bh", "significant_bh"]
    exact = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    pairs = persist_for_plan(pairs.withColumn("slug", slug("commodity")))
    paths = []
    for row in pairs.select("slug").distinct().orderBy("slug").collect():  # one per commodity
        paths.append(f"{out_dir}/posthoc_{row['slug']}")
        pairs.where(F.col("slug") == row["slug"]).select(*columns).write.mode("overwrite").options(**exact).csv(paths[-1])
    schema = ("commodity string, state_a string, state_b string, median_diff double, U_statistic double, "
              "p_value double, p_value_bh double, significant_bh boolean")
    back = spark.read.schema(schema).options(**exact).csv(paths) if paths else spark.createDataFrame([], schema)
    return back.select(slug("commodity").alias("slug"), *columns)


def csv_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    wide = Panel.from_folder(spark, folder).wide
    top = ranktests.top_significant(ranktests.kruskal_wallis(wide))
    return export_posthoc_csv(ranktests.pairwise_mann_whitney(wide, top), out_dir or new_run_dir(spark, "posthoc"))


def _figures(section: str, df: DataFrame, item: str | None = None) -> DataFrame:
    """One row per number or flag of a report: section, item, metric and value."""
    metrics = [f.name for f in df.schema if isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    return df.select(F.lit(section).alias("section"), (F.col(item) if item else F.lit("")).alias("item"), values.alias("f")).select("section", "item", "f.*")


def analysis_figures(wide: DataFrame, long_df: DataFrame) -> DataFrame:
    """Every figure of the analysis, one row each."""
    tests = persist_for_plan(power.kruskal_power_table(wide))
    vif = regression.state_vif(wide)
    dispersion = describe.cross_state_dispersion(wide.where(F.col("commodity").isin(INTERVENED_COMMODITIES)))
    sections = [
        ("overall_summary", describe.overall_summary(wide), None),
        ("price_correlation", describe.price_correlation(wide), None),
        ("summary_by_state", describe.summary_by_state(wide), "state"),
        ("summary_by_commodity", describe.summary_by_commodity(wide), "commodity"),
        ("shape_moments", describe.shape_moments(wide), None),
        ("levene_test", ranktests.levene_test(wide), None),
        ("kruskal_power_table", tests, "commodity"),
        ("kruskal_power_table", tests.agg(F.count_if("significant_bh").alias("n_significant")), None),
        ("top_significant", ranktests.top_significant(tests), "commodity"),
        ("model_diagnostics", regression.model_diagnostics(wide), None),
        ("state_effects", regression.state_effects(regression.fixed_effects_ols(wide)), "state"),
        ("state_vif", vif.agg(F.min("vif").alias("min"), F.max("vif").alias("max"), F.avg("vif").alias("mean")), None),
        ("cross_state_dispersion", dispersion, "year_month"),
        ("volatility_test", changes.volatility_test(wide, INTERVENED_COMMODITIES), None),
        ("outlier_sensitivity", resampling.outlier_sensitivity(long_df, wide), None),
        ("shapiro_wilk", resampling.shapiro_wilk(wide, 5000, 42), None),
        ("bootstrap_median", resampling.bootstrap_median(wide, 500, 42), None),
    ]
    return reduce(DataFrame.unionByName, [_figures(*s) for s in sections])


def write_results(panel: Panel, out_dir: str) -> DataFrame:
    """Write the results document, replacing an earlier one, and read it back."""
    long_df, wide = panel.cleaned.tables
    doc = analysis_figures(wide, long_df)
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(f"{out_dir}/results")
    return panel.raw.sparkSession.read.schema(doc.schema).json(f"{out_dir}/results")


def headline_results(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every figure of the analysis, the normality test and the bootstrap interval included."""
    return write_results(Panel.from_folder(spark, folder), out_dir or new_run_dir(spark, "results"))


def results_document(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis job: the results document and a post-hoc table per top commodity; returns
    the document's figures that are exact, so without those drawn at random."""
    out = out_dir or new_run_dir(spark, "results")
    panel = Panel.from_folder(spark, folder)
    doc = write_results(panel, out)
    wide = panel.cleaned.tables[1]
    top = ranktests.top_significant(ranktests.kruskal_wallis(wide))
    export_posthoc_csv(ranktests.pairwise_mann_whitney(wide, top), out)
    return doc.where(~F.col("section").isin("shapiro_wilk", "bootstrap_median"))


def json_report_io(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the manifest, quality report and results documents as JSON; read the results back."""
    out = out_dir or new_run_dir(spark, "reports")
    p = Panel.from_folder(spark, folder)
    archives.ingest_manifest(tables.read_table(spark, folder, "source_archives"), p.registry) \
        .coalesce(1).write.mode("overwrite").json(f"{out}/manifest")
    quality_report(*p.cleaned.tables).coalesce(1).write.mode("overwrite").json(f"{out}/quality_report")
    return write_results(p, out)


def refreshed_panel(spark: SparkSession, folder: str, out_dir: str) -> PanelStore:
    """The stored panel under ``out_dir`` with the landed rows and then the delivered archives of a data folder.

    Calling it again adds only what has been delivered since.
    """
    landed = tables.price_rows(spark, folder)
    store = PanelStore(tables.source_registry(spark, folder), out_dir, landed.schema)
    if store.landed().where("batch = 'landed'").isEmpty():
        store.add(landed, "landed")
    delivered = tables.read_table(spark, folder, "source_archives")
    lineage_log.audited(spark, "refresh_prices", {"source_archives": delivered}, {"raw_prices": landed, "prices_wide": store.wide()},
                        lambda: store.add_deliveries(delivered, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)))
    return store


def refresh_with_new_deliveries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The wide panel after newly delivered archives were merged into the stored tables."""
    return refreshed_panel(spark, folder, out_dir or new_run_dir(spark, "refresh")).wide()


def release_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Do newly delivered archives change the states' median markups and their ranking?"""
    landed, registry = tables.price_rows(spark, folder), tables.source_registry(spark, folder)
    last = landed.agg(F.max("seq")).first()[0] or 0
    lines = archives.union_sources(tables.read_table(spark, folder, "source_archives"), registry, dt.datetime(1970, 1, 1), last)
    both = landed.unionByName(lines.select(*landed.columns))
    return describe.compare_releases(Panel.from_folder(spark, folder).wide, cleaning.clean_long(both, registry).wide)
