"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads the stored tables (and the landed feed pages where it loads
data) from ``base_dir`` with declared schemas and returns a DataFrame; jobs
that change tables write new snapshots below the session's checkpoint folder
and never touch ``base_dir``. Parameters that a report fixes (model, date
range, k) are keyword arguments with the documented defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import analytics as A
from creditflow.operators import approx as X
from creditflow.operators import audit as U
from creditflow.operators import derived as D
from creditflow.operators import journeys as J
from creditflow.operators import load as LD
from creditflow.operators import markov as MK
from creditflow.operators import models as M
from creditflow.operators import reviews as R
from creditflow.operators import validate as VR
from creditflow.plans import attribution as AT
from creditflow.plans import ingest as IN
from creditflow.plans import rebuild as RB
from creditflow.plans import replay as RP
from creditflow.plans.ingest import LoadSettings, source_records
from creditflow.session import apply_defaults, new_work_dir
from creditflow.streaming import attribution as SA
from creditflow.streaming import touchpoints as ST
from creditflow.sources import feed
from creditflow.sources.store import TableStore
from creditflow.sources.tables import SOURCES, read_table

JOURNEY_OUTPUT = list(J.JOURNEY_COLUMNS)

# The exported tables were current at this time; deliveries that started at or
# after the cut-off only repair missing parents.
EXPORT_SETTINGS = LoadSettings(now=dt.datetime(2026, 9, 1, 12), cutoff=dt.datetime(2026, 9, 1, 3, 45))
# Rows that had arrived by then make up the earlier of two compared runs
EARLIER_RUN = dt.datetime(2026, 8, 15)


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    apply_defaults(spark)
    return [read_table(spark, base_dir, n) for n in names]


def materialized(df: DataFrame, purpose: str = "validated") -> DataFrame:
    """Write a frame as Parquet below the session's checkpoint folder and
    read it back.

    Validated records are filtered and joined downstream; without a barrier
    the optimizer would inline the whole rule tree into every pushed-down
    predicate. The written table also cuts the lineage and survives the loss
    of executors.
    """
    target = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


def journeys(spark: SparkSession, base_dir: str, lookback_days: int = 30) -> DataFrame:
    t, c = _tables(spark, base_dir, "touchpoints", "conversions")
    return J.assemble_journeys(t, c, lookback_days)


def attribution(spark: SparkSession, base_dir: str, models=None,
                half_life_days: float = 7.0) -> DataFrame:
    """Enriched attribution rows (with channel, touch_at, conv_at)."""
    return M.attribute_enriched(journeys(spark, base_dir), models, half_life_days)


def stored_attribution(spark: SparkSession, base_dir: str, models=None) -> DataFrame:
    """``attribution`` written once, for reports that read it more than once."""
    return materialized(attribution(spark, base_dir, models), "attribution")


def _results_only(df: DataFrame) -> DataFrame:
    return df.select(*M.RESULT_COLUMNS)


# --- journeys and models ----------------------------------------------------

def assemble_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys(spark, base_dir).select(*JOURNEY_OUTPUT)


def empty_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    t, c = _tables(spark, base_dir, "touchpoints", "conversions")
    return J.empty_journeys(c, J.assemble_journeys(t, c))


def model_rows(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    return _results_only(M.attribute(journeys(spark, base_dir), [model]))


def last_touch_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_rows(spark, base_dir, "last_touch")


def first_touch_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_rows(spark, base_dir, "first_touch")


def linear_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_rows(spark, base_dir, "linear")


def time_decay_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_rows(spark, base_dir, "time_decay")


def position_based_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_rows(spark, base_dir, "position_based")


def only_clicks(touch: dict[str, Column]) -> Column:
    """Weight 1 for clicks, 0 for everything else."""
    return (touch["touch_type"] == "click").cast("int")


def custom_model_attribution(spark: SparkSession, base_dir: str, name: str = "clicks_only",
                             weight: M.WeightRule = only_clicks) -> DataFrame:
    """Add an attribution model by name and store its rows beside those of the others."""
    M.register_model(name, weight)
    return run_attribution(spark, base_dir, [name])


def markov_channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each channel adds to the chance that a user's path ends in an order."""
    return MK.markov_attribution(MK.channel_steps(*_tables(spark, base_dir, "touchpoints", "conversions")))


def attribution_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five models' rows computed from the stored tables (no write)."""
    return _results_only(M.attribute(journeys(spark, base_dir)))


def attribution_run_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t, c = _tables(spark, base_dir, "touchpoints", "conversions")
    j = materialized(J.assemble_journeys(t, c), "journeys")
    return U.attribution_run_stats(M.attribute(j), J.empty_journeys(c, j))


def relative_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.relative_credit(_results_only(stored_attribution(spark, base_dir)))


def channel_path_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.channel_path_transitions(materialized(journeys(spark, base_dir), "journeys"))


def revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t, c = _tables(spark, base_dir, "touchpoints", "conversions")
    j = materialized(J.assemble_journeys(t, c), "journeys")
    return U.revenue_reconciliation(c, M.attribute(j), J.empty_journeys(c, j))


# --- rollups ----------------------------------------------------------------

def spend_by_channel(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    s, c = _tables(spark, base_dir, "ad_spend", "campaigns")
    return A.spend_by_channel(s, c, start, end)


def channel_performance(spark: SparkSession, base_dir: str, model: str = "linear",
                        start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    s, c = _tables(spark, base_dir, "ad_spend", "campaigns")
    return A.channel_performance(attribution(spark, base_dir, [model]), s, c, model, start, end)


def campaign_performance(spark: SparkSession, base_dir: str, model: str = "linear",
                         start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    s, c = _tables(spark, base_dir, "ad_spend", "campaigns")
    return A.campaign_performance(attribution(spark, base_dir, [model]), s, c, model, start, end)


def model_comparison(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                     end: dt.date | None = None, models=None) -> DataFrame:
    return A.model_comparison(attribution(spark, base_dir, models), models, start, end)


def comparison_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.comparison_totals(attribution(spark, base_dir))


def timeseries_revenue(spark: SparkSession, base_dir: str, model: str = "linear",
                       granularity: str = "week", start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    return A.timeseries(attribution(spark, base_dir, [model]), model, granularity, start, end)


def top_journeys(spark: SparkSession, base_dir: str, model: str = "linear",
                 limit: int = 20) -> DataFrame:
    (c,) = _tables(spark, base_dir, "conversions")
    return A.top_journeys(stored_attribution(spark, base_dir, [model]), c, model, limit)


def recent_runs(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    (r,) = _tables(spark, base_dir, "ingestion_runs")
    return A.recent_runs(r, n)


def quarantine_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    (q,) = _tables(spark, base_dir, "quarantined_records")
    return A.quarantine_breakdown(q)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ("campaigns", "ad_spend", "touchpoints", "conversions", "quarantined_records",
             "ingestion_runs")
    return A.table_row_counts(dict(zip(names, _tables(spark, base_dir, *names))))


def conversion_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    (c,) = _tables(spark, base_dir, "conversions")
    return A.conversion_date_range(c)


def dashboard_summary(spark: SparkSession, base_dir: str, model: str = "last_touch") -> DataFrame:
    c, t, s, cp = _tables(spark, base_dir, "conversions", "touchpoints", "ad_spend", "campaigns")
    return A.dashboard_summary(stored_attribution(spark, base_dir), c, t, s, cp, model)


def side_by_side_models(spark: SparkSession, base_dir: str, left: str = "last_touch",
                        right: str = "first_touch") -> DataFrame:
    s, c = _tables(spark, base_dir, "ad_spend", "campaigns")
    res = stored_attribution(spark, base_dir, [left, right])
    return D.side_by_side_models(A.channel_performance(res, s, c, left),
                                 A.channel_performance(res, s, c, right))


def comparison_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    res = stored_attribution(spark, base_dir)
    return D.comparison_matrix(A.model_comparison(res), A.comparison_totals(res))


def headline_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.headline_disagreement(model_comparison(spark, base_dir))


def journey_credit_overlay(spark: SparkSession, base_dir: str, model: str = "last_touch",
                           limit: int = 12) -> DataFrame:
    return D.journey_credit_overlay(stored_attribution(spark, base_dir, ["linear", model]), model, limit)


def top_normalized_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    (q,) = _tables(spark, base_dir, "quarantined_records")
    return D.top_normalized_reasons(q)


def caught_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    (r,) = _tables(spark, base_dir, "ingestion_runs")
    return D.caught_rate(r)


def latest_runs_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    (r,) = _tables(spark, base_dir, "ingestion_runs")
    return D.latest_runs_duration(r)


def top_journey_touches(spark: SparkSession, base_dir: str, model: str = "linear", limit: int = 20) -> DataFrame:
    (t,) = _tables(spark, base_dir, "touchpoints")
    return R.top_journey_touches(stored_attribution(spark, base_dir, [model]), t, model, limit)


def period_over_period_performance(
        spark: SparkSession, base_dir: str,
        before: tuple[dt.date, dt.date] = (dt.date(2026, 7, 1), dt.date(2026, 7, 31)),
        after: tuple[dt.date, dt.date] = (dt.date(2026, 8, 1), dt.date(2026, 8, 31))) -> DataFrame:
    s, c = _tables(spark, base_dir, "ad_spend", "campaigns")
    return R.period_over_period(stored_attribution(spark, base_dir), s, c, before, after)


def time_decay_sensitivity(spark: SparkSession, base_dir: str, lookback_days=(7, 30, 90),
                           half_life_hours=(1, 24, 168, 720)) -> DataFrame:
    longest = materialized(journeys(spark, base_dir, max(lookback_days)), "journeys")
    return R.time_decay_sensitivity(longest, lookback_days, half_life_hours)


def acquisition_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    c, s, cp = _tables(spark, base_dir, "conversions", "ad_spend", "campaigns")
    return R.acquisition_cohorts(journeys(spark, base_dir), c, s, cp)


def _earlier_rows(spark: SparkSession, base_dir: str, before: dt.datetime) -> DataFrame:
    """Attribution rows of what had arrived before a point in time."""
    t, c = (x.where(F.col("ingested_at") < F.lit(before).cast("timestamp"))
            for x in _tables(spark, base_dir, "touchpoints", "conversions"))
    return _results_only(M.attribute(J.assemble_journeys(t, c)))


def _two_runs(spark: SparkSession, base_dir: str, before: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The stored rows of an earlier attribution run and of one over everything."""
    return (materialized(_earlier_rows(spark, base_dir, before), "earlier-run"),
            materialized(attribution_rows(spark, base_dir), "later-run"))


def attribution_results_history(spark: SparkSession, base_dir: str, before: dt.datetime = EARLIER_RUN) -> DataFrame:
    """What changed in the attribution rows since an earlier run."""
    return R.attribution_changes(*_two_runs(spark, base_dir, before))


def attribution_history_summary(spark: SparkSession, base_dir: str, before: dt.datetime = EARLIER_RUN) -> DataFrame:
    """How many attribution rows were added, removed, changed and left as they
    were since an earlier run, per model."""
    return R.attribution_change_counts(*_two_runs(spark, base_dir, before))


def attribution_rerun(spark: SparkSession, base_dir: str, before: dt.datetime = EARLIER_RUN) -> DataFrame:
    """Results of an earlier run brought up to date in place, with its report."""
    store = _store(spark, base_dir, "attribution-rerun")
    store.write("attribution_results", _earlier_rows(spark, base_dir, before).withColumn(
        "computed_at", F.lit(before).cast("timestamp")), partition_by=("model_name",))
    return AT.rerun_attribution(store)


# --- audits and profiles ----------------------------------------------------

def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.dataset_summary(*_tables(spark, base_dir, "campaigns", "ad_spend", "touchpoints",
                                      "conversions"))


def channel_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.channel_breakdown(*_tables(spark, base_dir, "campaigns", "ad_spend", "touchpoints"))


def touches_before_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.touches_before_conversion(*_tables(spark, base_dir, "touchpoints", "conversions"))


def spend_vs_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.spend_vs_observed(*_tables(spark, base_dir, "ad_spend", "touchpoints"))


def opening_closing_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.opening_closing_channels(*_tables(spark, base_dir, "touchpoints"))


def duplicate_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.duplicate_key_audit(*_tables(spark, base_dir, "campaigns", "ad_spend", "touchpoints",
                                          "conversions"))


def counter_identity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.counter_identity_audit(*_tables(spark, base_dir, "ingestion_runs"))


def out_of_window_rows(spark: SparkSession, base_dir: str,
                       first_day: dt.date = dt.date(2026, 4, 1),
                       last_day: dt.date = dt.date(2026, 9, 1)) -> DataFrame:
    t, c, s = _tables(spark, base_dir, "touchpoints", "conversions", "ad_spend")
    return U.out_of_window_rows(t, c, s, first_day, last_day)


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.late_arrival_profile(*_tables(spark, base_dir, "ad_spend", "touchpoints", "conversions"))


def source_date_range_scan(spark: SparkSession, base_dir: str,
                           start: dt.date = dt.date(2026, 8, 1),
                           end: dt.date = dt.date(2026, 8, 7)) -> DataFrame:
    s, t, c = _tables(spark, base_dir, "ad_spend", "touchpoints", "conversions")
    return U.source_date_range_scan(s, t, c, start, end)


def quarantine_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.quarantine_counts(*_tables(spark, base_dir, "quarantined_records"))


# --- approximate figures ----------------------------------------------------

def approx_distinct_users_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_distinct_users_by_channel(*_tables(spark, base_dir, "touchpoints"))


def approx_journey_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_journey_length_quantiles(journeys(spark, base_dir))


def approx_time_to_convert_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_time_to_convert_quantiles(journeys(spark, base_dir))


# --- feed, validation and loads ---------------------------------------------

def _store(spark: SparkSession, base_dir: str, purpose: str) -> TableStore:
    """A fresh snapshot store over the tables of ``base_dir`` (read only)."""
    apply_defaults(spark)
    return TableStore.over_folder(spark, base_dir, new_work_dir(spark, purpose))


def _records(spark: SparkSession, base_dir: str, source: str | None = None) -> DataFrame:
    (fp,) = _tables(spark, base_dir, "feed_pages")
    if source is not None:
        fp = fp.where(F.col("source") == source)
    return feed.unnest_records(fp)


def unnest_feed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    (fp,) = _tables(spark, base_dir, "feed_pages")
    return feed.unnest_feed_pages(fp)


def page_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    (fp,) = _tables(spark, base_dir, "feed_pages")
    return feed.page_audit(fp)


def validated(spark: SparkSession, base_dir: str, source: str,
              now: dt.datetime = EXPORT_SETTINGS.now) -> DataFrame:
    return VR.validate_records(_records(spark, base_dir, source), source, now)


def validate_campaign_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return VR.published(validated(spark, base_dir, "campaigns"), "campaigns")


def validate_ad_spend_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return VR.published(validated(spark, base_dir, "ad_spend"), "ad_spend")


def validate_touchpoint_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return VR.published(validated(spark, base_dir, "touchpoints"), "touchpoints")


def validate_conversion_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return VR.published(validated(spark, base_dir, "conversions"), "conversions")


def _all_validated(spark: SparkSession, base_dir: str, now: dt.datetime = EXPORT_SETTINGS.now) -> DataFrame:
    parts = [VR.route(VR.validate_records(_records(spark, base_dir, s), s, now)) for s in SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _routed(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialized(_all_validated(spark, base_dir))


def route_valid_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    return _all_validated(spark, base_dir)


def describe_validation_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reason text of every rejected record of every source."""
    return (_routed(spark, base_dir).where(F.col("route") == "quarantine")
            .select("source", "delivery_id", "page", "position", "error_reason"))


def orphan_campaign_split(spark: SparkSession, base_dir: str,
                          settings: LoadSettings | None = None) -> DataFrame:
    """Dry run of the campaign check on deduplicated valid spend and touches
    of all deliveries."""
    settings = settings or LoadSettings(now=EXPORT_SETTINGS.now)
    fp, campaigns = _tables(spark, base_dir, "feed_pages", "campaigns")
    parts = []
    for source in ("ad_spend", "touchpoints"):
        v = materialized(VR.validate_records(source_records(fp, source, settings), source,
                                             settings.now))
        survivors = LD.dedupe_last_wins(v.where(F.col("valid")), VR.NATURAL_KEYS[source])
        organic = F.col("organic") if source == "touchpoints" else None
        split = LD.campaign_split(survivors, campaigns, organic)
        key = (F.col("event_id") if source == "touchpoints" else
               F.concat_ws("/", "campaign_id", F.date_format("date", "yyyy-MM-dd")))
        parts.append(split.select(F.lit(source).alias("source"), key.alias("record_key"),
                                  F.when(F.col("split") == "organic", F.lit(None))
                                  .otherwise(F.col("campaign_id")).alias("campaign_id"), "split"))
    return parts[0].unionByName(parts[1])


def parent_campaign_repair(spark: SparkSession, base_dir: str,
                           settings: LoadSettings | None = None) -> DataFrame:
    """Append campaigns that only the re-delivery carries; returns the inserted rows."""
    settings = settings or EXPORT_SETTINGS
    store = _store(spark, base_dir, "parent-repair")
    before = store.read("campaigns")
    RP.repair_parents(store, settings)
    return store.read("campaigns").join(before.select("external_id"), "external_id", "left_anti")


def _ingest(spark: SparkSession, base_dir: str, sources: list[str], table: str,
            settings: LoadSettings | None = None) -> DataFrame:
    store = _store(spark, base_dir, f"ingest-{table}")
    IN.run_ingestion(store, sources, settings or EXPORT_SETTINGS, strict=True).collect()
    return store.read(table)


def ingest_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir, ["campaigns"], "campaigns")


def ingest_ad_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir, ["campaigns", "ad_spend"], "ad_spend")


def ingest_touchpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir, ["campaigns", "touchpoints"], "touchpoints")


def ingest_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir, ["conversions"], "conversions")


def run_ingestion(spark: SparkSession, base_dir: str, sources=None) -> DataFrame:
    store = _store(spark, base_dir, "run-ingestion")
    return IN.run_ingestion(store, sources, EXPORT_SETTINGS)


def ingestion_with_failed_load(spark: SparkSession, base_dir: str, failing: str = "campaigns") -> DataFrame:
    """A drill: all sources are ingested while one table refuses to be written."""
    store = _store(spark, base_dir, "failed-load")
    write = store.write

    def refuse(name: str, *args, **options) -> DataFrame:
        if name == failing:
            raise OSError(f"{name} cannot be written")
        return write(name, *args, **options)

    store.write = refuse
    return IN.run_ingestion(store, settings=EXPORT_SETTINGS)


def replay_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _store(spark, base_dir, "replay")
    return RP.replay_quarantine(store, settings=EXPORT_SETTINGS)


def replay_recovery_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.replay_recovery_rate(replay_quarantine(spark, base_dir))


def run_attribution(spark: SparkSession, base_dir: str, models=None) -> DataFrame:
    store = _store(spark, base_dir, "run-attribution")
    return _results_only(AT.run_attribution(store, models))


def full_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    return RB.full_rebuild(_store(spark, base_dir, "full-rebuild"), EXPORT_SETTINGS)


def bootstrap_if_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    return RB.bootstrap_if_empty(_store(spark, base_dir, "bootstrap"), EXPORT_SETTINGS)


def reset_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return RB.reset_tables(_store(spark, base_dir, "reset"))


def incremental_attribution(spark: SparkSession, base_dir: str,
                            settings: LoadSettings | None = None) -> DataFrame:
    """Score the stored tables, load the feed, then re-score only what changed."""
    settings = settings or EXPORT_SETTINGS
    store = _store(spark, base_dir, "incremental")
    AT.run_attribution(store)
    t_before, c_before = store.read("touchpoints"), store.read("conversions")
    IN.run_ingestion(store, ["campaigns", "touchpoints", "conversions"], settings).collect()
    affected = AT.affected_conversions(t_before, store.read("touchpoints"),
                                       store.read("conversions"), settings.load_time_col())
    return _results_only(AT.rescore(store, affected))


# --- streaming and restartable loads -----------------------------------------

def streaming_touchpoint_upsert(spark: SparkSession, base_dir: str,
                                settings: LoadSettings | None = None) -> DataFrame:
    """Campaigns loaded as in ingest_campaigns, then the touchpoint pages of
    ``base_dir`` consumed as a stream; returns the touchpoints table."""
    settings = settings or EXPORT_SETTINGS
    store = _store(spark, base_dir, "touchpoint-stream")
    IN.run_ingestion(store, ["campaigns"], settings).collect()
    ST.run_touchpoint_stream(store, base_dir, f"{store.root}/_stream_checkpoint", settings, max_files=None)
    return store.read("touchpoints")


def streaming_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Touchpoints and conversions of ``base_dir`` consumed as streams into an
    initially empty state; returns the attribution rows kept current."""
    store = _store(spark, base_dir, "attribution-stream")
    for name in ("touchpoints", "conversions", "attribution_results"):
        store.empty(name)
    SA.run_attribution_stream(store, base_dir, f"{store.root}/_stream_checkpoint")
    return _results_only(store.read("attribution_results"))


def resume_ingestion_after_stop(spark: SparkSession, base_dir: str, stop_after_chunks: int = 2,
                                settings: LoadSettings | None = None) -> DataFrame:
    """A touchpoints load stopped part way and restarted from its saved
    progress; the restarted job opens the store afresh from its manifest."""
    settings = settings or EXPORT_SETTINGS
    store = _store(spark, base_dir, "resume")
    IN.run_ingestion(store, ["campaigns"], settings).collect()
    try:
        IN.ingest_resumable(store, "touchpoints", settings, stop_after_chunks=stop_after_chunks)
    except IN.StopRequested:
        pass
    restarted = TableStore(spark, store.root)
    return IN.ingest_resumable(restarted, "touchpoints", settings)
