"""Test that rows per chart aggregation task stay bounded as the batch size grows."""

from pyspark.sql.functions import spark_partition_id

from playmart.schema import LOG_EVENTS
from playmart.streaming import live
from tests.builders import with_source_position, make_play, write_rows
from tests.compare import assert_rows


def test_large_batch_increases_task_count_not_task_size(spark, tmp_path, monkeypatch):
    rows_per_task, original_chart = [], live._chart

    def chart_spy(totals_df):
        rows_per_task.extend(
            row_count
            for _, row_count in totals_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return original_chart(totals_df)

    monkeypatch.setattr(live, "_chart", chart_spy)
    monkeypatch.setattr(live, "COUNTS_PER_TASK", 100, raising=False)
    events = [make_play(song=f"Song {n:03}") for n in [*range(1000), 500]]
    write_rows(
        tmp_path / "log_events.parquet",
        LOG_EVENTS,
        with_source_position("a.json", events),
    )

    charts_df = live.stream_trending_songs(spark, str(tmp_path)).select(
        "position", "song", "plays"
    )
    assert_rows(
        charts_df,
        4 * [(1, "Song 500", 2), *((n + 2, f"Song {n:03}", 1) for n in range(4))],
    )
    assert max(rows_per_task) <= 4 * 150
