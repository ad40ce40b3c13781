"""Test compaction and quote retention, including job failures and concurrent appends."""

import math
from pathlib import Path

import pytest

from tests.builders import utc_time, make_quote, quotes
from tests.compare import collect_sorted_tuples
from tickmood.jobs.compaction import compact
from tickmood.jobs.retention import roll_up_expired_quotes
from tickmood.plans.storage import COMPACT_AT, compact_store
from tickmood.schemas import QUOTE_SUMMARIES, QUOTES
from tickmood.sources import files
from tickmood.sources.archive import Archive
from tickmood.sources.tables import ParquetTable

ENDED = "2024-03-06"
OPEN = "2024-03-07"
NOW = utc_time("2024-03-07 12:00")


@pytest.fixture
def table(spark, tmp_path):
    """Build a table from three appends, each adding one quote to a closed day partition and one to the open one."""
    table = ParquetTable(spark, str(tmp_path), QUOTES)
    for n in range(3):
        closed_day_quote = make_quote(f"1{n}:00", float(n), id=n, symbol="ETH ")
        table.append(
            quotes(spark, closed_day_quote, make_quote(f"{OPEN} 01:00", 5.0, id=n + 3))
        )
    return table


@pytest.fixture
def before_commit(monkeypatch):
    """Return a function that registers a hook to run once, just before the next file swap commits."""
    original_write_text, hooks = files.write_text, []

    def write_text_with_hook(spark, path, text):
        if "/_commits/" in path and hooks:
            hooks.pop()()
        original_write_text(spark, path, text)

    monkeypatch.setattr(files, "write_text", write_text_with_hook)
    return hooks.append


def crash():
    raise OSError("lost before the commit")


def test_compaction_merges_closed_partitions_and_is_idempotent(table):
    rows = collect_sorted_tuples(table.read())
    small_files = table.data_files(ENDED)
    open_day_files = table.data_files(OPEN)
    assert compact(table, NOW) == [ENDED]
    compacted_files = table.data_files(ENDED)
    assert (len(small_files), len(compacted_files), table.data_files(OPEN)) == (
        3,
        1,
        open_day_files,
    )
    assert compact(table, NOW) == [] and table.data_files(ENDED) == compacted_files
    assert table.superseded_files() == [
        f"{table.day_folder(ENDED)}/{name}" for name in small_files
    ]
    for path in table.superseded_files():
        Path(path).unlink()
    assert collect_sorted_tuples(table.read()) == rows and collect_sorted_tuples(
        table.read(utc_time("11:00"), utc_time("11:30")), "id"
    ) == [(1,)]


def test_compaction_skips_sufficiently_large_files(table):
    assert compact(table, NOW, target_bytes=1000) == []


def test_compaction_tolerates_crash_and_concurrent_append(spark, table, before_commit):
    before_commit(crash)
    with pytest.raises(OSError, match="lost"):
        compact(table, NOW)
    assert collect_sorted_tuples(table.read(), "id") == [(n,) for n in range(6)]

    before_commit(lambda: table.append(quotes(spark, make_quote("10:00", 9.0, id=6))))
    for expected_file_count in (2, 1):
        compact(table, NOW)
        assert collect_sorted_tuples(table.read(), "id") == [(n,) for n in range(7)]
        assert len(table.data_files(ENDED)) == expected_file_count


def test_upsert_updates_compacted_partition(spark, table):
    compact(table, NOW)
    table.upsert(quotes(spark, make_quote("11:00", 8.0, id=1)))
    assert collect_sorted_tuples(table.read_days([ENDED]), "id", "askprice") == [
        (0, 0.0),
        (1, 8.0),
        (2, 2.0),
    ]


def test_rollup_counts_each_expired_quote_exactly_once(spark, table, before_commit):
    summaries = ParquetTable(spark, table.root, QUOTE_SUMMARIES)

    def run_rollup():
        return roll_up_expired_quotes(
            table, summaries, cutoff=utc_time("12:00"), trend_mark=utc_time("09:00")
        )

    def read_state():
        return collect_sorted_tuples(
            table.read_days([ENDED]), "id"
        ), collect_sorted_tuples(summaries.read(), "symbol", "retired", "avgaskprice")

    before_commit(crash)
    with pytest.raises(OSError, match="lost"):
        run_rollup()
    assert read_state() == ([(0,), (1,), (2,)], [])
    assert (run_rollup(), run_rollup()) == ([ENDED], [])
    assert read_state() == ([(2,)], [("ETH", 1, 0.0), ("ETH", 1, 1.0)])

    late_quotes = [
        make_quote("11:00:30", ask, id=n, symbol="ETH")
        for n, ask in [(7, 4.0), (8, math.nan)]
    ]
    table.append(
        quotes(
            spark,
            *late_quotes,
            make_quote("09:00:59", math.inf, id=9),
            make_quote("09:01", 1.0, id=10),
        )
    )
    run_rollup()
    assert read_state() == (
        [(2,), (10,)],
        [("BTCUSDT", 1, None), ("ETH", 1, 0.0), ("ETH", 3, 2.5)],
    )


def test_compaction_preserves_all_archive_rows(spark, archive_dir):
    stored_df = compact_store(spark, archive_dir)
    archive = Archive(spark, archive_dir)
    for name, source_df in {
        "price_quotes": archive.quotes(),
        "social_posts": archive.posts(),
    }.items():
        assert repr(
            collect_sorted_tuples(
                stored_df.filter(stored_df.table_name == name), *source_df.columns
            )
        ) == repr(collect_sorted_tuples(source_df))
    for timestamp, is_closed, files_before, files_after in collect_sorted_tuples(
        stored_df, "timestamp", "ended", "files_before", "files_after"
    ):
        assert is_closed == (timestamp.date() < COMPACT_AT.date())
        assert files_before > 1 and files_after == (1 if is_closed else files_before)
