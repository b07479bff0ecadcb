"""Tests that streaming jobs produce the same output regardless of micro-batch boundaries, input order and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql.functions import count_distinct

from bidlake.dataset import load, load_stream
from bidlake.operators.versions import DELIVERY_PREFERENCE, deduplicate_by_preference
from bidlake.storage.journal import Journal
from bidlake.streaming import queries
from bidlake.streaming.monitors import DailyArrivals, FeedHealth, FilingSessionizer
from bidlake.streaming.tables import (
    BronzeLanding,
    MonthlySummaries,
    PreferredVersions,
    UpdateClassifier,
)
from tests.support import START, to_multiset, run_equivalent_sql, make_filing, filings


def run_with_restart(spark, job_factory, source_dir, table_name, tmp_path):
    """Stream a table as three randomly split files, simulating a crash and restart before the second batch commits."""
    arrow_table = pyarrow.parquet.read_table(f"{source_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(4).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    input_dir = tmp_path / "in [1]" / f"{table_name}.parquet"
    input_dir.mkdir(parents=True)

    def process_splits(*split_ids):
        for split_id in split_ids:
            pyarrow.parquet.write_table(
                arrow_table.take(shuffled_indices[split_id::3]),
                input_dir / f"{split_id}.parquet",
            )
        job = job_factory()
        return job, job.catch_up(
            load_stream(spark, str(input_dir.parent), table_name, files_per_batch=1)
        )

    job, _ = process_splits(0, 1)
    for commit_file in Path(job.folder.path, "checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    return process_splits(2)[1]


@pytest.mark.parametrize(
    "job, name, query",
    [
        (DailyArrivals, "filings", queries.stream_daily_arrivals),
        (FilingSessionizer, "filings", queries.stream_filing_sessions),
        (MonthlySummaries, "filings", queries.stream_monthly_summary),
        (FeedHealth, "feed_pages", queries.stream_feed_health),
    ],
)
def test_aggregates_match_sql_after_restart(
    spark, awkward_dir, folder, tmp_path, job, name, query
):
    result_df = run_with_restart(
        spark, lambda: job(folder), awkward_dir, name, tmp_path
    )
    assert to_multiset(result_df) == to_multiset(run_equivalent_sql(query, awkward_dir))


def test_late_record_rewrites_only_affected_sessions(spark, folder, tmp_path):
    def process_filings(*minute_offsets):
        rows = [
            make_filing(
                "A", row_id=n, billed_entity_number="1", published_at=to_event_time(n)
            )
            for n in minute_offsets
        ]
        filings(spark, rows).write.mode("append").parquet(
            str(tmp_path / "filings.parquet")
        )
        return FilingSessionizer(folder).catch_up(
            load_stream(spark, str(tmp_path), "filings")
        )

    def to_event_time(minutes):
        return START + timedelta(minutes=minutes)

    process_filings(0, 60, *range(200, 2000, 100))
    sessions_df = process_filings(30)
    assert sessions_df.count() == 19 and to_multiset(
        sessions_df.filter("row_count > 1")
    ) == to_multiset([("1", to_event_time(0), to_event_time(60), 3, 0)])
    assert Journal(folder / "sessions").read(["1"]).count() == 2


def test_bronze_lands_each_record_exactly_once_and_preserves_values(
    spark, awkward_dir, folder, tmp_path
):
    bronze_df = run_with_restart(
        spark, lambda: BronzeLanding(folder), awkward_dir, "filings", tmp_path
    )
    assert to_multiset(bronze_df) == to_multiset(
        load(spark, awkward_dir, "filings").distinct()
    )
    assert all(path.endswith(".json.gz") for path in bronze_df.inputFiles())


def test_preferred_versions_match_batch_deduplication(
    spark, awkward_dir, folder, tmp_path
):
    result_df = run_with_restart(
        spark,
        lambda: PreferredVersions(folder),
        awkward_dir,
        "filing_updates",
        tmp_path,
    )
    assert to_multiset(result_df) == to_multiset(
        deduplicate_by_preference(
            load(spark, awkward_dir, "filing_updates"), preference=DELIVERY_PREFERENCE
        )
    )


def test_update_classification_matches_sql_after_restart(
    spark, awkward_dir, folder, tmp_path, hot_keys
):
    published_df = deduplicate_by_preference(load(spark, awkward_dir, "filings"))
    result_df = run_with_restart(
        spark,
        lambda: UpdateClassifier(folder, published_df),
        awkward_dir,
        "filing_updates",
        tmp_path,
    )
    assert to_multiset(result_df) == to_multiset(
        run_equivalent_sql(queries.stream_update_triage, awkward_dir)
    )
    assert result_df.select(count_distinct("verdict")).first()[0] == 5


def test_starting_job_leaves_spark_conf_unchanged(spark, awkward_dir, folder):
    before = spark.conf.getAll
    FeedHealth(folder).catch_up(load_stream(spark, awkward_dir, "feed_pages"))
    assert spark.conf.getAll == before


def test_output_is_readable_between_micro_batches(spark, awkward_dir, folder):
    job = MonthlySummaries(folder)
    streaming_query = job.start(
        load_stream(spark, awkward_dir, "filings"), processingTime="1 second"
    )
    try:
        streaming_query.processAllAvailable()
        assert streaming_query.isActive
        assert to_multiset(job.read()) == to_multiset(
            run_equivalent_sql(queries.stream_monthly_summary, awkward_dir)
        )
    finally:
        streaming_query.stop()
