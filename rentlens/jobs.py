"""Runnable jobs: each takes a SparkSession and a landing-zone directory.

A landing-zone directory holds the raw tables as ``<name>.parquet``
(see :mod:`rentlens.sources.landing`). Every job returns a lazy DataFrame over
the whole tables; nothing is collected to the driver. Jobs that maintain stored
tables (layers, merges, streams) write below the session's shared checkpoint
folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import (
    bronze,
    codes,
    fetchlog,
    gold,
    modelling,
    prices,
    quality,
    rents,
    series,
    silver,
    sketches,
    snapshot,
)
from rentlens.plans import layers
from rentlens.plans.ledger import merge_documents
from rentlens.plans.merge import NewestTable, newest_price_months
from rentlens.plans.ingest import ingest_documents
from rentlens.plans.withdrawal import withdraw_from_panel
from rentlens.sources import documents
from rentlens.sources.landing import Landing
from rentlens.sources.storage import fresh_root, read_dataset, shared_scratch
from rentlens.streaming.answers import maintain_answers
from rentlens.streaming.cells import CELL_TABLE_COLUMNS, maintain_latest_cells
from rentlens.streaming.documents import ingest_document_stream
from rentlens.streaming.monitor import monitor_fetch_stream


# ---------------------------------------------------------------- snapshot

def latest_series_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All rows of each series' newest fetch."""
    return snapshot.latest_series_snapshot(Landing(spark, root).indicator_rows)


def current_snapshot(spark: SparkSession, root: str, indicators: Column | None = None) -> DataFrame:
    """The current panel: the snapshot every bronze panel is cut from.

    A series never depends on another indicator, so a condition on the catalog
    (``indicators``) is applied to the landed rows before the snapshot is taken.
    """
    land = Landing(spark, root)
    if indicators is None:
        return latest_series_snapshot(spark, root)
    wanted = land.indicators.where(indicators).select("indicator_id")
    return snapshot.latest_series_snapshot(land.indicator_rows.join(wanted, "indicator_id", "left_semi"))


def indicator_snapshot(spark: SparkSession, root: str, indicator_id: int) -> DataFrame:
    """The current panel of one indicator; the filter reaches every scan of the landed panel."""
    rows = Landing(spark, root).indicator_rows.where(F.col("indicator_id") == indicator_id)
    return snapshot.latest_series_snapshot(rows)


# ---------------------------------------------------------------- bronze

def bronze_rents(spark: SparkSession, root: str) -> DataFrame:
    """The all-string rent panel of the current snapshot."""
    return bronze.bronze_rents(indicator_snapshot(spark, root, bronze.RENT_INDICATOR))


def _homes(spark: SparkSession, root: str, indicator_id: int) -> DataFrame:
    return bronze.bronze_homes(indicator_snapshot(spark, root, indicator_id), indicator_id)


def bronze_homes_started(spark: SparkSession, root: str) -> DataFrame:
    """The all-string panel of homes started."""
    return _homes(spark, root, bronze.HOMES_STARTED_INDICATOR)


def bronze_homes_finished(spark: SparkSession, root: str) -> DataFrame:
    """The all-string panel of homes finished."""
    return _homes(spark, root, bronze.HOMES_FINISHED_INDICATOR)


def bronze_consumer_index(spark: SparkSession, root: str) -> DataFrame:
    """The national headline inflation records, renamed, with lineage."""
    return bronze.bronze_consumer_index(Landing(spark, root).price_records)


# ---------------------------------------------------------------- silver

def silver_annual_rent_unordered(spark: SparkSession, root: str) -> DataFrame:
    """Typed annual rent rows without the presentation sort (input of later steps)."""
    return silver.annual_rent(bronze_rents(spark, root))


def silver_annual_rent(spark: SparkSession, root: str) -> DataFrame:
    """Typed published annual rent rows, presented by geography and year."""
    return silver_annual_rent_unordered(spark, root).orderBy("area", "sub_area", F.col("year").asc_nulls_first())


def silver_homes_started(spark: SparkSession, root: str) -> DataFrame:
    """Yearly homes started: published rows united with quarter sums, distinct."""
    return silver.annual_homes(bronze_homes_started(spark, root))


def silver_homes_finished(spark: SparkSession, root: str) -> DataFrame:
    """Yearly homes finished with the same reconciliation."""
    return silver.annual_homes(bronze_homes_finished(spark, root))


def silver_homes_prefer_published(spark: SparkSession, root: str) -> DataFrame:
    """One homes-finished figure per year: published, else the quarter sum."""
    return silver.annual_homes_prefer_published(bronze_homes_finished(spark, root))


def silver_consumer_index_unordered(spark: SparkSession, root: str) -> DataFrame:
    """Monthly national rates without the presentation sort (input of later steps)."""
    return silver.consumer_index(bronze_consumer_index(spark, root))


def silver_consumer_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly national inflation rates merged across fetch windows, by month."""
    return silver_consumer_index_unordered(spark, root).orderBy("year", "month")


def annual_series_all_indicators(spark: SparkSession, root: str) -> DataFrame:
    """One annual figure per catalog indicator, geography and year."""
    land = Landing(spark, root)
    return silver.annual_series(current_snapshot(spark, root), land.indicators)


def unfinished_year_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Full-year counts to expect where a series' latest year has only some quarters."""
    return silver.unfinished_years(current_snapshot(spark, root, F.col("measure") == "quantity"))


# ---------------------------------------------------------------- gold

def gold_started_vs_finished(spark: SparkSession, root: str) -> DataFrame:
    """Homes started beside homes finished, with the gap."""
    return gold.started_vs_finished(silver_homes_started(spark, root), silver_homes_finished(spark, root))


def gold_before_after_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean homes finished before and after the 2007 pivot."""
    return gold.before_after_average(silver_homes_finished(spark, root))


def gold_rent_trend(spark: SparkSession, root: str) -> DataFrame:
    """Annual rent by year for every geography, presented in order."""
    return gold.rent_trend(silver_annual_rent_unordered(spark, root)).orderBy(
        "area", "sub_area", F.col("year").asc_nulls_first()
    )


def gold_supply_rent_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson's r of homes finished and rent per geography, from 2005."""
    return gold.supply_rent_correlation(silver_homes_finished(spark, root), silver_annual_rent_unordered(spark, root))


def positional_supply_rent_correlation(spark: SparkSession, root: str) -> DataFrame:
    """The literal pairing of homes and rent rows by position."""
    return gold.positional_supply_rent_correlation(
        silver_homes_finished(spark, root), silver_annual_rent_unordered(spark, root)
    )


def gold_year_end_inflation(spark: SparkSession, root: str) -> DataFrame:
    """The December inflation rate of each year from 2005."""
    return gold.year_end_inflation(silver_consumer_index_unordered(spark, root)).orderBy("year")


def gold_inflation_adjusted_rent(spark: SparkSession, root: str) -> DataFrame:
    """Rent beside the previous matched year's rent grown by this year's December rate."""
    return gold.inflation_adjusted_rent(
        silver_annual_rent_unordered(spark, root), silver_consumer_index_unordered(spark, root)
    )


# ---------------------------------------------------------------- panel history

def panel_as_of(spark: SparkSession, root: str, as_of: str = "2023-07-01 00:00:00+00:00") -> DataFrame:
    """The newest value of each cell among fetches made by ``as_of`` (UTC)."""
    return snapshot.panel_as_of(Landing(spark, root).indicator_rows, as_of)


def cell_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a cell's value between successive fetches."""
    return snapshot.cell_revisions(Landing(spark, root).indicator_rows)


def figure_reliability(spark: SparkSession, root: str) -> DataFrame:
    """How far figures published at each age, by rows or documents, still were from the latest ones."""
    land = Landing(spark, root)
    rows = land.indicator_rows.select(*layers.PANEL_COLUMNS)
    return snapshot.figure_reliability(rows.unionByName(layers.document_panel_rows(land.landed_docs)))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeated verbatim inside one fetch, with copy counts."""
    return snapshot.exact_duplicate_rows(Landing(spark, root).indicator_rows)


def late_published_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells first published after an earlier fetch had already passed their period end."""
    return snapshot.late_published_cells(Landing(spark, root).indicator_rows)


# ---------------------------------------------------------------- data quality

def cell_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cells per indicator failing the silver parsing rules."""
    land = Landing(spark, root)
    return quality.parse_audit(land.indicator_rows, land.indicators)


def annual_quarter_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Published annual counts that differ from the sum of their quarters."""
    return quality.annual_quarter_conflicts(
        current_snapshot(spark, root, F.col("measure") == "quantity"), Landing(spark, root).indicators
    )


def quarter_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Quarters present per quarterly series and year."""
    return quality.quarter_completeness(
        current_snapshot(spark, root, F.col("grain") == "quarterly"), Landing(spark, root).indicators
    )


def indicator_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Geographies, rows, years and annual share per indicator."""
    return quality.indicator_coverage(current_snapshot(spark, root), Landing(spark, root).indicators)


def series_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Years missing inside each current series."""
    return series.year_gaps(annual_series_all_indicators(spark, root), ["indicator_id", "area", "sub_area"])


def value_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Annual figures far from their series' median by the robust z-score."""
    return series.robust_outliers(annual_series_all_indicators(spark, root), ["indicator_id", "area", "sub_area"])


# ---------------------------------------------------------------- sketches and samples

def approx_distinct_cells(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cells ever published per indicator."""
    return sketches.approx_distinct_cells(Landing(spark, root).indicator_rows)


def heavy_geographies(spark: SparkSession, root: str) -> DataFrame:
    """Geographies holding at least 1% of the landed panel."""
    return sketches.heavy_geographies(Landing(spark, root).indicator_rows)


def stratified_cell_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 1% sample of the current cells, drawn per indicator."""
    cells = snapshot.newest_cells(Landing(spark, root).indicator_rows)
    return sketches.stratified_sample(cells, fraction=0.01, seed=7)


def approx_rent_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of municipal rents per year."""
    municipal = _indicator(spark, root, bronze.RENT_INDICATOR).where(F.col("area") == "105")
    return sketches.approx_quantiles(municipal, ["year"], "value", {"p50": 0.5, "p90": 0.9})


# ---------------------------------------------------------------- rent and building analytics

def _indicator(spark: SparkSession, root: str, indicator_id: int) -> DataFrame:
    """One indicator's annual values per geography and year."""
    annual = silver.annual_series(indicator_snapshot(spark, root, indicator_id), Landing(spark, root).indicators)
    return silver.indicator_values(annual, indicator_id)


def rent_growth_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year rent change per geography."""
    return series.growth_yoy(series.yearly_mean_rent(silver_annual_rent_unordered(spark, root)))


def missing_year_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Annual rent with inner gaps filled by linear interpolation."""
    return series.interpolate_missing_years(_indicator(spark, root, bronze.RENT_INDICATOR))


def exponential_rent_smoothing(spark: SparkSession, root: str) -> DataFrame:
    """Exponentially smoothed annual rent (alpha 0.5)."""
    return series.exponential_smoothing(_indicator(spark, root, bronze.RENT_INDICATOR), alpha=0.5)


def rolling_homes_finished(spark: SparkSession, root: str) -> DataFrame:
    """Three-year trailing mean of homes finished."""
    return series.trailing_mean(_indicator(spark, root, bronze.HOMES_FINISHED_INDICATOR), years=3)


def rent_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Linear trend over the latest ten rent years and next year's forecast."""
    return series.linear_trend_forecast(_indicator(spark, root, bronze.RENT_INDICATOR))


def construction_completion_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Homes finished per home started, per geography and year."""
    return series.ratio_of(
        _indicator(spark, root, bronze.HOMES_FINISHED_INDICATOR),
        _indicator(spark, root, bronze.HOMES_STARTED_INDICATOR),
        "finished", "started", "ratio",
    ).select("area", "sub_area", "year", "started", "finished", "ratio")


def rent_affordability(spark: SparkSession, root: str) -> DataFrame:
    """Yearly rent as a percentage of household income."""
    return series.ratio_of(
        _indicator(spark, root, bronze.RENT_INDICATOR),
        _indicator(spark, root, bronze.HOUSEHOLD_INCOME_INDICATOR),
        "rent", "income", "burden_pct", scale=1200.0,
    ).select("area", "sub_area", "year", "rent", "income", "burden_pct")


def top_rent_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """The ten most expensive municipalities of each year, ties kept."""
    municipal = _indicator(spark, root, bronze.RENT_INDICATOR).where(F.col("area") == "105")
    return series.top_k_per_year(municipal, k=10).select("year", "sub_area", F.col("value").alias("amount"), "rank")


def lagged_supply_rent_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of homes finished k years earlier with rent, k = 0..3."""
    return series.lagged_correlation(
        _indicator(spark, root, bronze.HOMES_FINISHED_INDICATOR),
        _indicator(spark, root, bronze.RENT_INDICATOR),
        lags=[0, 1, 2, 3],
        first_year=gold.FIRST_YEAR,
    )


# ---------------------------------------------------------------- prices

def _merged_months(spark: SparkSession, root: str) -> DataFrame:
    return prices.merged_months(Landing(spark, root).price_records)


def price_annual_summary(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean and December value of every price series."""
    return prices.annual_summary(_merged_months(spark, root))


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a monthly price value between successive fetches."""
    return prices.revisions(Landing(spark, root).price_records)


def price_window_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Month window of each price fetch: bounds, count, gaps, repeats."""
    return prices.window_coverage(Landing(spark, root).price_records)


def cumulative_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Compounded price level from December rates, 2005 = 100, per series."""
    return prices.cumulative_index(prices.december_rates(_merged_months(spark, root)), base_year=gold.FIRST_YEAR)


def rent_component_gap(spark: SparkSession, root: str) -> DataFrame:
    """National rent component minus headline inflation, each December."""
    dec = prices.annual_summary(_merged_months(spark, root)).select("series", "year", "december")
    rent = dec.where(F.col("series") == bronze.NATIONAL_RENT_SERIES).select("year", F.col("december").alias("rent_rate"))
    head = dec.where(F.col("series") == bronze.NATIONAL_HEADLINE_SERIES).select(
        "year", F.col("december").alias("headline_rate")
    )
    both = rent.join(head, "year").where(F.col("rent_rate").isNotNull() & F.col("headline_rate").isNotNull())
    return both.select("year", "rent_rate", "headline_rate", (F.col("rent_rate") - F.col("headline_rate")).alias("gap"))


def real_rent(spark: SparkSession, root: str) -> DataFrame:
    """Annual rent in constant 2005 money, deflated by the national headline index."""
    index = cumulative_price_index(spark, root).where(F.col("series") == bronze.NATIONAL_HEADLINE_SERIES)
    rent = series.yearly_mean_rent(silver_annual_rent_unordered(spark, root))
    joined = rent.join(F.broadcast(index.select("year", "index")), "year")
    return joined.select(
        "area", "sub_area", "year", "amount", "index", (F.col("amount") * 100 / F.col("index")).alias("real_amount")
    )


def rent_vs_inflation_gap(spark: SparkSession, root: str) -> DataFrame:
    """How often and by how much rent growth beat December inflation since 2005."""
    growth = rent_growth_yoy(spark, root)
    rates = gold.year_end_inflation(silver_consumer_index_unordered(spark, root)).select("year", "value")
    joined = growth.join(F.broadcast(rates), "year").where(
        F.col("growth_pct").isNotNull() & F.col("value").isNotNull()
    )
    return joined.groupBy("area", "sub_area").agg(
        F.count(F.lit(1)).alias("years"),
        F.count(F.when(F.col("growth_pct") > F.col("value"), F.lit(1))).alias("years_above"),
        F.avg(F.col("growth_pct") - F.col("value")).alias("mean_gap"),
    )


# ---------------------------------------------------------------- fetch log

def _requests(spark: SparkSession, root: str) -> DataFrame:
    return fetchlog.distinct_requests(Landing(spark, root).fetches)


def fetch_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily request outcomes, retries and latency per source."""
    return fetchlog.health_report(_requests(spark, root))


def approx_fetch_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and p99 answer latency per source and month."""
    return fetchlog.latency_quantiles(_requests(spark, root))


def unanswered_requests(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests never followed by a success for the same target."""
    return fetchlog.unanswered(_requests(spark, root))


def stale_series(spark: SparkSession, root: str) -> DataFrame:
    """Indicator extracts whose newest landed fetch is over 180 days old."""
    land = Landing(spark, root)
    used = land.indicator_rows.select("fetch_id").unionByName(land.landed_docs.select("fetch_id"))
    return fetchlog.stale_extracts(_requests(spark, root), used, limit_days=180)


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Extracts and price series to request again: never usable, failed last, or stale."""
    land = Landing(spark, root)
    read = _classified(spark, root).where(F.col("status").isin(documents.STATUS_INDICATOR, documents.STATUS_PRICE))
    landed = land.indicator_rows.select("fetch_id").unionByName(land.price_records.select("fetch_id"))
    return fetchlog.refetch_plan(_requests(spark, root), landed.unionByName(read.select("fetch_id")), limit_days=180)


def orphan_fetch_references(spark: SparkSession, root: str) -> DataFrame:
    """Fetch ids used by landed data that the fetch log does not know."""
    land = Landing(spark, root)
    return fetchlog.orphan_references(
        land.fetches,
        {
            "indicator_rows": land.indicator_rows,
            "price_records": land.price_records,
            "landed_docs": land.landed_docs,
        },
    )


# ---------------------------------------------------------------- landed documents

def _classified(spark: SparkSession, root: str) -> DataFrame:
    return documents.classify(documents.parse(Landing(spark, root).landed_docs))


def document_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Status, copies and row counts of every landed document."""
    docs = Landing(spark, root).landed_docs
    return documents.validation_report(documents.classify(documents.parse(docs)), documents.landing_copies(docs))


def bronze_ingest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Flatten landed indicator documents into the stored bronze panel; quarantine the rest."""
    result = ingest_documents(Landing(spark, root).landed_docs, fresh_root(spark, "ingest"))
    return result.panel(spark).select("fetch_id", "indicator_id", *documents.PANEL_CELLS)


def malformed_document_rows(spark: SparkSession, root: str) -> DataFrame:
    """Positional rows of indicator documents without exactly five cells."""
    result = ingest_documents(Landing(spark, root).landed_docs, fresh_root(spark, "ingest"))
    return result.quarantine_rows(spark)


def bronze_price_documents(spark: SparkSession, root: str) -> DataFrame:
    """Price documents flattened into series, year, month and value records."""
    result = ingest_documents(Landing(spark, root).landed_docs, fresh_root(spark, "ingest"))
    return result.price_documents(spark).select("fetch_id", "series", "year", "month", "value")


def _code_entries(spark: SparkSession, root: str) -> DataFrame:
    return documents.code_list_entries(_classified(spark, root))


def bronze_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (code, name) pairs of the neighbourhood level of all code lists."""
    return codes.level_codes(_code_entries(spark, root), documents.NEIGHBOURHOOD_LEVEL)


def code_list_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """One canonical name per level and code across all landed code lists."""
    return codes.canonical_names(_code_entries(spark, root))


def labelled_rent_panel(spark: SparkSession, root: str) -> DataFrame:
    """Annual rent rows with the geography's canonical name."""
    rent = silver_annual_rent_unordered(spark, root)
    named = codes.attach_names(rent, code_list_all_levels(spark, root), level_col="area")
    return named.select("area", "sub_area", "name", "year", "amount")


def neighbourhood_rent_panel(spark: SparkSession, root: str) -> DataFrame:
    """Annual rent of every neighbourhood with its canonical name."""
    panel = indicator_snapshot(spark, root, bronze.RENT_INDICATOR).where(F.col("area") == documents.NEIGHBOURHOOD_LEVEL)
    rent = silver.annual_series(panel, Landing(spark, root).indicators)
    named = codes.attach_names(rent, code_list_all_levels(spark, root), level_col=None, level=documents.NEIGHBOURHOOD_LEVEL)
    return named.select("sub_area", "name", "year", F.col("value").alias("amount"), "source")


# ---------------------------------------------------------------- layered builds

def bronze_build(spark: SparkSession, root: str, storage: str | None = None) -> DataFrame:
    """Store the bronze layer from everything landed, five datasets; return their rows.

    ``storage`` is the folder whose datasets are replaced; without it a new one is begun.
    """
    store = storage or fresh_root(spark, "bronze-build")
    layers.build_bronze(Landing(spark, root), store)
    layers.cut_bronze(spark, store)
    return layers.bronze_rows(spark, store)


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the four silver datasets from the landed panel and price records; return their rows."""
    land = Landing(spark, root)
    store = fresh_root(spark, "silver-build")
    layers.build_silver(spark, store, land.indicator_rows, land.price_records)
    return layers.silver_rows(spark, store)


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Build silver, then store the gold answer tables; return the per-geography answers."""
    land = Landing(spark, root)
    store = fresh_root(spark, "gold-build")
    layers.build_silver(spark, store, land.indicator_rows, land.price_records)
    layers.build_gold(spark, store)
    return read_dataset(spark, store, "gold", "answers")


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run bronze (landed rows plus documents), silver and gold; return the adjusted rent table."""
    store = layers.refresh(spark, root, fresh_root(spark, "refresh"))
    return read_dataset(spark, store, "gold", "inflation_adjusted_rent").select(
        "area", "sub_area", "year", "amount", "adjusted_price"
    )


# ---------------------------------------------------------------- incremental merges

def incremental_panel_merge(spark: SparkSession, root: str, storage: str | None = None) -> DataFrame:
    """Upsert the landed panel, then newly landed documents, into the stored newest-cell panel.

    ``storage`` is the folder of the table to go on with; without it a new one is begun.
    Documents whose fetch is already in the table's ledger are skipped before
    they are parsed, so merging the same documents again does no work.
    """
    land = Landing(spark, root)
    table = NewestTable(spark, f"{storage or fresh_root(spark, 'panel-merge')}/state/panel", snapshot.newest_cells)
    table.upsert(land.indicator_rows.select(*CELL_TABLE_COLUMNS))
    docs = table.unmerged(land.landed_docs)
    table.upsert(layers.document_panel_rows(docs).select(*CELL_TABLE_COLUMNS), seen=docs)
    return table.read().select(*CELL_TABLE_COLUMNS)


def panel_merge_ledger(spark: SparkSession, root: str, storage: str | None = None) -> DataFrame:
    """Merge landed documents into the stored panel; report what each one added, changed or left alone.

    ``storage`` is the folder of the panel to go on with; without it a new one is begun.
    """
    return merge_documents(spark, Landing(spark, root), storage or fresh_root(spark, "panel-ledger"))


def panel_fetch_withdrawal(spark: SparkSession, root: str, storage: str | None = None,
                           fetches: DataFrame | None = None) -> DataFrame:
    """Take ``fetches`` back out of the stored panel; return the cells they had set, before and after.

    By default those are the fetches that the request log doesn't know. ``storage`` is the folder
    of the panel to go on with; without it a new one is begun.
    """
    return withdraw_from_panel(spark, Landing(spark, root), storage or fresh_root(spark, "withdrawal"), fetches)


PRICE_MONTH_COLUMNS = ["series", "year", "month", "value", "type", "fetch_id", "fetched_at"]


def incremental_price_merge(spark: SparkSession, root: str, storage: str | None = None) -> DataFrame:
    """Upsert landed price records, then price documents, into the stored monthly table.

    ``storage`` is the folder of the table to go on with; without it a new one is begun.
    """
    land = Landing(spark, root)
    table = NewestTable(spark, f"{storage or fresh_root(spark, 'price-merge')}/state/price_months", newest_price_months)
    records = land.price_records.select(
        "series",
        F.col("anyo").alias("year"),
        F.col("fk_periodo").alias("month"),
        F.col("valor").alias("value"),
        F.col("fk_tipodato").alias("type"),
        "fetch_id",
        "fetched_at",
    )
    table.upsert(records)
    landed = table.unmerged(land.landed_docs)
    docs = layers.document_price_rows(landed).select(
        "series",
        F.col("anyo").alias("year"),
        F.col("fk_periodo").alias("month"),
        F.col("valor").alias("value"),
        F.col("fk_tipodato").alias("type"),
        "fetch_id",
        "fetched_at",
    )
    table.upsert(docs, seen=landed)
    return table.read().select(*PRICE_MONTH_COLUMNS)


# ---------------------------------------------------------------- streams

def streaming_latest_cells(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed panel into the upserted table of newest cell values."""
    table = maintain_latest_cells(spark, Landing(spark, root).path("indicator_rows"), fresh_root(spark, "cells-stream"))
    return table.read().select(*CELL_TABLE_COLUMNS)


def streaming_document_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed documents into the bronze panel, once per fetch."""
    ingest = ingest_document_stream(spark, Landing(spark, root).path("landed_docs"), fresh_root(spark, "docs-stream"))
    return ingest.panel().select("fetch_id", "indicator_id", *documents.PANEL_CELLS)


def streaming_fetch_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Stream the request log into hourly counts per outcome."""
    monitor = monitor_fetch_stream(spark, Landing(spark, root).path("fetches"), fresh_root(spark, "fetch-stream"))
    return monitor.report()


def streaming_answers(spark: SparkSession, root: str, storage: str | None = None) -> DataFrame:
    """Stream landed documents into the stored answers to the three questions.

    ``storage`` is the folder of the answers to go on with; without it new ones are begun.
    """
    return maintain_answers(Landing(spark, root), storage or fresh_root(spark, "answers-stream")).answers()


# ---------------------------------------------------------------- models

def rent_drivers_regression(spark: SparkSession, root: str) -> DataFrame:
    """Rent growth regressed on last year's homes finished and December inflation."""
    growth = rent_growth_yoy(spark, root)
    finished = _indicator(spark, root, bronze.HOMES_FINISHED_INDICATOR)
    december = gold.year_end_inflation(silver_consumer_index_unordered(spark, root)).select("year", "value")
    return modelling.rent_drivers(growth, finished, december, first_year=gold.FIRST_YEAR)


def rent_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Each geography's rent forecast a year ahead, beside last year's rent grown by inflation."""
    cpi = silver_consumer_index_unordered(spark, root)
    december = cpi.where(F.col("month") == gold.YEAR_END_MONTH).select("year", "value")
    return rents.rent_forecasts(rents.forecast_examples(_indicator(spark, root, bronze.RENT_INDICATOR), december))


def rent_factor_screening(spark: SparkSession, root: str) -> DataFrame:
    """How the yearly growth of every other indicator moves with rent growth, per geography."""
    return rents.factor_screening(
        annual_series_all_indicators(spark, root), Landing(spark, root).indicators, bronze.RENT_INDICATOR, gold.FIRST_YEAR
    )


def rent_intervention_effect(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's rent change around the 2020 intervention, beside the others of its region."""
    municipal = _indicator(spark, root, bronze.RENT_INDICATOR).where(F.col("area") == "105")
    return rents.intervention_effect(municipal, Landing(spark, root).geographies)


def gentrifying_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    """Neighbourhoods whose rents rise faster, or slower, than their municipality's."""
    trends = rents.neighbourhood_trends(_indicator(spark, root, bronze.RENT_INDICATOR), Landing(spark, root).geographies)
    level = documents.NEIGHBOURHOOD_LEVEL
    names = code_list_all_levels(spark, root).where(F.col("level") == level)
    named = codes.attach_names(trends, names, level_col=None, level=level)
    return named.select(
        "sub_area", "name", "municipality", "n_years", "first_year", "last_year", "first_ratio", "last_ratio", "trend"
    )


def geography_clustering(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """K-means segments of all municipalities by the shape of their yearly rent changes."""
    municipal = _indicator(spark, root, bronze.RENT_INDICATOR).where(F.col("area") == "105")
    return modelling.cluster_trajectories(modelling.rent_trajectories(series.interpolate_missing_years(municipal)), k=k)


def structural_break_years(spark: SparkSession, root: str) -> DataFrame:
    """The year where each annual series' trend changes most."""
    return modelling.structural_breaks(annual_series_all_indicators(spark, root), ["indicator_id", "area", "sub_area"])


def _counts(spark: SparkSession, root: str) -> DataFrame:
    """Annual values of all indicators that count things."""
    panel = current_snapshot(spark, root, F.col("measure") == "quantity")
    annual = silver.annual_series(panel, Landing(spark, root).indicators)
    return annual.select("indicator_id", "area", "sub_area", "year", "value")


def hierarchical_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Municipal counts scaled to their region's total, and neighbourhood counts
    to their (reconciled) municipality's total, per quantity indicator and year."""
    values = _counts(spark, root)
    membership = modelling.membership(Landing(spark, root).geographies)
    municipal = modelling.proportional_reconciliation(values.where(F.col("area") == "105"), values, membership)
    towns = municipal.select("indicator_id", "area", "sub_area", "year", F.col("reconciled").alias("value"))
    neighbourhood = modelling.proportional_reconciliation(values.where(F.col("area") == "107"), towns, membership)
    return municipal.unionByName(neighbourhood)


def rollup_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts published for regions and municipalities beside the sum of the geographies directly below."""
    return modelling.rollup_gaps(_counts(spark, root), Landing(spark, root).geographies)


# ---------------------------------------------------------------- answers

def rent_vs_inflation_adjusted_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of years whose rent exceeded the previous matched year's rent grown by inflation."""
    return gold.share_above_inflation(
        silver_annual_rent_unordered(spark, root), silver_consumer_index_unordered(spark, root)
    )


def answers_per_geography(spark: SparkSession, root: str) -> DataFrame:
    """The three questions answered for every geography in one table."""
    return gold.answers(
        silver_homes_finished(spark, root),
        silver_annual_rent_unordered(spark, root),
        silver_consumer_index_unordered(spark, root),
    )


def answer_changes(spark: SparkSession, root: str) -> DataFrame:
    """How the landed documents change every geography's answers, and how many figures behind them."""
    shared_scratch(spark)
    land = Landing(spark, root)
    classified = _classified(spark, root).checkpoint()
    old = layers.answer_series(land.indicator_rows, land.price_records)
    return gold.answer_changes(old, layers.answer_series(*layers.everything_landed(land, classified)))


def housing_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """New households against homes finished per geography and year, with the shortage since 2005."""
    return gold.housing_shortfall(
        _indicator(spark, root, bronze.HOUSEHOLDS_INDICATOR), _indicator(spark, root, bronze.HOMES_FINISHED_INDICATOR)
    )
