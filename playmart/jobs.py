"""The ready-made jobs. Each takes a session and a data folder, and returns its result as a DataFrame.

A data folder holds landed deliveries as ``<name>.parquet`` and the star, as a warehouse or as exported
tables. No job changes it: those that write do so in a scratch copy.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from playmart.models import artists, forecast, propensity, recommend, segments
from playmart.plans import (
    corrections,
    incremental,
    landing,
    rebuild,
    reset,
    strict,
    transfer,
    upkeep,
)
from playmart.quality import deliveries, matching, warehouse
from playmart.reports import (
    adhoc,
    audience,
    engagement,
    estimates,
    music,
    overview,
    sessions,
    traffic,
)
from playmart.star import catalog, facts, play_times, plays, users
from playmart.streaming import dedup, live, loads

Job = Callable[[SparkSession, str], DataFrame]

_ALL_JOBS = (
    catalog.dim_songs,
    catalog.dim_artists,
    catalog.song_catalog,
    facts.fact_songplays,
    facts.fact_songplays_exact,
    facts.lookup_songs_exact,
    play_times.dim_time,
    plays.stage_plays,
    users.dim_users,
    users.users_by_event_time,
    users.user_level_history,
    corrections.replace_day_facts,
    corrections.repair_unmatched_plays,
    corrections.backfill_fact_ids,
    corrections.catalog_changes,
    incremental.incremental_load,
    incremental.insert_songs,
    incremental.insert_artists,
    incremental.upsert_users,
    incremental.insert_time,
    incremental.insert_songplays,
    incremental.append_new_plays,
    landing.scan_song_files,
    landing.scan_log_files,
    landing.quarantine_log_lines,
    rebuild.load_catalog,
    rebuild.load_logs,
    rebuild.full_load,
    rebuild.resume_interrupted_load,
    reset.reset_warehouse,
    upkeep.drop_and_reclaim,
    strict.load_logs_all_or_nothing,
    strict.bulk_append_facts,
    transfer.export_delimited_plays,
    transfer.import_delimited_plays,
    transfer.load_delimited_facts,
    transfer.publish_to_database,
    deliveries.count_source_files,
    deliveries.catalog_profile,
    deliveries.log_field_drift,
    deliveries.type_violations,
    deliveries.required_value_violations,
    deliveries.key_violations,
    deliveries.log_delivery_audit,
    matching.match_quality_daily,
    matching.missing_catalog_songs,
    matching.fact_artist_conflicts,
    matching.fuzzy_catalog_match,
    matching.artist_name_groups,
    warehouse.check_warehouse,
    warehouse.orphan_audit,
    warehouse.time_table_audit,
    warehouse.reconcile_daily_plays,
    warehouse.replay_check,
    adhoc.sql_over_star,
    audience.top_users,
    audience.top_users_all_levels,
    audience.users_by_gender,
    audience.plays_by_platform,
    audience.listeners_by_state,
    audience.audience_cube,
    engagement.active_users_rolling,
    engagement.weekly_retention,
    engagement.upgrade_funnel,
    estimates.approx_artist_listeners,
    estimates.approx_rolling_listeners,
    estimates.approx_session_quantiles,
    estimates.approx_heavy_songs,
    music.weekly_song_chart,
    music.artist_listening_time,
    music.songs_played_together,
    overview.table_counts,
    overview.dimension_preview,
    overview.resolved_plays_preview,
    sessions.session_summary,
    sessions.page_transitions,
    sessions.song_skip_rates,
    traffic.plays_by_weekday,
    traffic.busiest_hours,
    traffic.plays_by_calendar_grain,
    traffic.peak_concurrent_plays,
    dedup.stream_dedup_events,
    live.stream_hourly_plays,
    live.stream_trending_songs,
    live.stream_listening_sessions,
    loads.stream_load_songplays,
    loads.stream_upsert_users,
    loads.stream_ingest_catalog,
    artists.artist_flow_rank,
    artists.artist_communities,
    forecast.forecast_hourly_plays,
    propensity.predict_churn,
    propensity.predict_upgrade,
    recommend.recommend_artists,
    recommend.learn_similar_songs,
    recommend.approx_similar_listeners,
    segments.listener_segments,
)

JOBS: Mapping[str, Job] = {job.__name__: job for job in _ALL_JOBS}
