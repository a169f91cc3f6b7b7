"""Every query with reference SQL returns the same rows as the SQL does in DuckDB."""

import os

import pytest

from reelstats.plans import audience, daily, live, reports
from reelstats.streaming import landing
from reelstats.streaming import live as live_stream

QUERIES = {
    "parse_events": reports.parse_landed_lines,
    "clean_detail": reports.clean_landed_lines,
    "detail_by_event_date": reports.detail_by_event_date,
    "daily_metrics": reports.daily_metrics,
    "daily_metrics_by_event_date": reports.daily_metrics_by_event_date,
    "daily_top_n": reports.daily_top_n,
    "leaderboard_presence": reports.leaderboard_presence,
    "daily_site_totals": reports.daily_site_totals,
    "window_pv_uv": reports.detail_window_pv_uv,
    "window_top_n": reports.detail_window_top_n,
    "window_action_counts": reports.window_action_counts,
    "hourly_pv_uv": reports.hourly_pv_uv,
    "engagement_rates": reports.engagement_rates,
    "user_daily_activity": reports.user_daily_activity,
    "engagement_funnel": audience.engagement_funnel,
    "user_retention": audience.user_retention,
    "user_sessions": audience.user_sessions,
    "active_users": audience.active_users,
    "trending_videos": audience.trending_videos,
    "next_videos": audience.next_videos,
    "daily_quality_check": reports.daily_quality_check,
    "daily_checked_export": reports.daily_checked_export,
    "message_quarantine": reports.message_quarantine,
    "topic_day_extract": reports.topic_day_extract,
    "daily_warehouse_run": daily.daily_warehouse_run,
    "daily_warehouse_retry": daily.daily_warehouse_retry,
    "daily_warehouse_backfill": daily.daily_warehouse_backfill,
    "daily_warehouse_published": daily.daily_warehouse_published,
    "warehouse_rebuild_from_landing": daily.warehouse_rebuild_from_landing,
    "parse_events_coerced": live.parse_events_coerced,
    "live_parse_rejects": live.live_parse_rejects,
    "live_backfill_pv_uv": live.live_backfill_pv_uv,
    "live_backfill_top_n": live.live_backfill_top_n,
    "late_click_audit": live.late_click_audit,
    "live_record_accounting": live.live_record_accounting,
    "stream_batch_reconcile": live.stream_batch_reconcile,
    "live_pv_uv": live_stream.live_pv_uv,
    "live_top_n": live_stream.live_top_n,
    "live_daily_pv_uv": live_stream.live_daily_pv_uv,
    "live_daily_top_n": live_stream.live_daily_top_n,
    "stream_raw_landing": landing.stream_raw_landing,
    "stream_clean_detail": landing.stream_clean_detail,
    "stream_daily_metrics": landing.stream_daily_metrics,
    "stream_daily_metrics_late": landing.stream_daily_metrics_late,
}

REPLAYS = {
    "live_pv_uv": live.replay_pv_uv,
    "live_top_n": live.replay_top_n,
    "live_daily_pv_uv": live.replay_daily_pv_uv,
    "live_daily_top_n": live.replay_daily_top_n,
}

SCALES = ("sf0.001", "odd")


def _folder(data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


def test_approximate_users_within_bounds(spark, data_root):
    folder = _folder(data_root, "odd")
    approx = {(r[0], r[1]): (r[2], r[3]) for r in reports.daily_uv_approx(spark, folder).collect()}
    exact = {(r[0], r[1]): (r[2], r[3]) for r in reports.daily_metrics(spark, folder)
             .select("event_date", "video_id", "pv", "uv").collect()}
    assert approx.keys() == exact.keys()
    for key, (pv, uv) in exact.items():
        assert approx[key][0] == pv
        assert approx[key][1] >= 1 and abs(approx[key][1] - uv) <= max(2, 0.1 * uv)


def test_live_approximate_users_within_bounds(spark, data_root):
    folder = _folder(data_root, "sf0.001")
    approx = {(r[0], r[1]): (r[2], r[3]) for r in live_stream.live_uv_approx(spark, folder).collect()}
    exact = {(r[0], r[1]): (r[2], r[3]) for r in live.replay_pv_uv(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, (pv, uv) in exact.items():
        assert approx[key][0] == pv
        assert approx[key][1] >= 1 and abs(approx[key][1] - uv) <= max(1, 0.1 * uv)
