import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.comparison import assert_same_rows, assert_same_table, run_duckdb
from tests.messy_tables import FEED_START, write_rows
from wagecurve import Dataset
from wagecurve.plans.means import rebuild_means
from wagecurve.queries import streams_sql
from wagecurve.queries.shared_sql import changed_means_cte
from wagecurve.schema import GROUP_KEY, MEANS_TABLE, SALARY
from wagecurve.sources.folders import Folder
from wagecurve.streaming import change_feeds, ingest
from wagecurve.streaming.runner import Pace


@pytest.fixture
def run_with_stops(monkeypatch):
    """Run a stream to completion, injecting one failure just before and one just after a commit."""

    def run(start_query) -> None:
        original_publish = Folder.publish_text
        for should_commit in (False, True):

            def failing_publish(*args, should_commit=should_commit):
                if should_commit:
                    original_publish(*args)
                raise RuntimeError("stopped")

            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException
            ):
                patched.setattr(Folder, "publish_text", failing_publish)
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (change_feeds.stream_means, MEANS_TABLE, streams_sql.STREAM_MAINTAIN_MEANS),
        (
            change_feeds.stream_insert_pairs,
            change_feeds.PAIRS_TABLE,
            streams_sql.STREAM_PAIR_INSERTS,
        ),
        (
            change_feeds.stream_activity,
            change_feeds.ACTIVITY_TABLE,
            streams_sql.STREAM_CHANGE_ACTIVITY,
        ),
    ],
    ids=["means", "pairs", "activity"],
)
def test_change_feed_streams_handle_restarts_and_out_of_order_events(
    spark, messy, messy_folder, tmp_path, run_with_stops, job, table, sql
):
    warehouse = Dataset(spark, messy_folder).working_copy(
        "salaries", "experience_levels"
    )

    def write_batch(batch_index: int) -> None:
        for feed in change_feeds.FEED_SCHEMAS:
            write_rows(
                feed,
                messy[feed][batch_index::2],
                tmp_path / feed / f"{batch_index}.parquet",
            )

    def start_query():
        return job(
            warehouse, *(str(tmp_path / feed) for feed in change_feeds.FEED_SCHEMAS)
        )

    write_batch(0)
    start_query().awaitTermination()
    write_batch(1)
    run_with_stops(start_query)

    expected = run_duckdb(messy_folder, sql)
    assert_same_table(
        warehouse.table(table).select(*expected.column_names).toArrow(), expected
    )


def test_means_are_up_to_date_after_each_batch(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    warehouse = Dataset(spark, folder).working_copy("salaries", "experience_levels")
    feeds = {
        feed: brute_force.read_rows(folder, feed) for feed in change_feeds.FEED_SCHEMAS
    }
    for batch_no in sorted(
        {row["batch_no"] for rows in feeds.values() for row in rows}
    ):
        for feed, rows in feeds.items():
            batch_rows = [row for row in rows if row["batch_no"] == batch_no]
            write_rows(feed, batch_rows, tmp_path / feed / f"{batch_no}.parquet")
        input_dirs = (str(tmp_path / feed) for feed in feeds)
        change_feeds.stream_means(warehouse, *input_dirs).awaitTermination()

        means_cte = changed_means_cte(*[f"batch_no <= {batch_no}"] * 2)
        expected = run_duckdb(folder, f"WITH {means_cte} FROM new_means")
        actual_df = warehouse.table(MEANS_TABLE).select(*expected.column_names)
        assert_same_table(actual_df.toArrow(), expected)


def test_pairs_for_skewed_id_are_distributed_across_tasks(warehouse, tmp_path):
    inserts = [
        {
            "seq": seq,
            "op": "insert",
            "changed_at": FEED_START,
            "new_id": seq if seq % 3 else 0,
        }
        for seq in range(300)
    ]
    for feed in change_feeds.FEED_SCHEMAS:
        write_rows(feed, inserts, tmp_path / feed / "1.parquet")
    input_dirs = (str(tmp_path / feed) for feed in change_feeds.FEED_SCHEMAS)
    change_feeds.stream_insert_pairs(warehouse, *input_dirs).awaitTermination()

    hot_key_df = warehouse.table(change_feeds.PAIRS_TABLE).filter("id = 0")
    rows_per_task = dict(
        hot_key_df.groupBy("_metadata.file_name").count().collect()
    ).values()
    assert sum(rows_per_task) == 100 * 100 and max(rows_per_task) < 0.4 * sum(
        rows_per_task
    )


def test_csv_files_load_exactly_once_across_restarts(
    warehouse, tmp_path, run_with_stops
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text("id\n1\nbad\n")
    ingest.stream_csv_files(warehouse, str(input_dir)).awaitTermination()
    (input_dir / "2.csv").write_text("id\n1\n2,wide\n")
    run_with_stops(lambda: ingest.stream_csv_files(warehouse, str(input_dir)))

    assert_same_rows(
        warehouse.table("salaries").select("file_id", "id"), [(1, 1), (2, 1)]
    )
    quarantine_df = warehouse.table("salaries_quarantine").select("file_id", "reason")
    assert_same_rows(quarantine_df, [(1, "bad_integer"), (2, "malformed_row")])


def test_running_stream_updates_means_after_each_file(
    spark, messy, messy_folder, tmp_path
):
    warehouse = Dataset(spark, messy_folder).working_copy("experience_levels")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = ingest.stream_salary_rows(
        warehouse, str(input_dir), Pace("100 milliseconds", 1)
    )
    try:
        for end in (200, 400):
            write_rows(
                "salaries",
                messy["salaries"][end - 200 : end],
                tmp_path / "landing.parquet",
            )
            (tmp_path / "landing.parquet").rename(input_dir / f"{end}.parquet")
            query.processAllAvailable()
            expected = brute_force.means(
                messy["salaries"][:end], messy["experience_levels"]
            )
            assert_same_rows(
                warehouse.table(MEANS_TABLE).select(*GROUP_KEY, SALARY), expected
            )
    finally:
        query.stop()


def test_lost_checkpoint_fails_stream_instead_of_skipping_new_files(
    warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text("id\n1\n")
    with warehouse.transaction() as txn:
        txn.set_mark("stream:csv_into_salaries", 5)
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        ingest.stream_csv_files(warehouse, str(input_dir)).awaitTermination()


def test_requests_are_processed_exactly_once_across_restarts(
    spark, messy, messy_folder, tmp_path, run_with_stops
):
    warehouse = Dataset(spark, messy_folder).working_copy(
        "salaries", "experience_levels"
    )
    rebuild_means(warehouse)
    write_rows(
        "trend_requests", messy["trend_requests"][:30], tmp_path / "first.parquet"
    )
    ingest.stream_requests(warehouse, str(tmp_path)).awaitTermination()
    write_rows(
        "trend_requests", messy["trend_requests"][30:], tmp_path / "second.parquet"
    )
    run_with_stops(lambda: ingest.stream_requests(warehouse, str(tmp_path)))

    answers_df = warehouse.table(ingest.ANSWERS_TABLE).select(
        "request_id", "status", "forecast"
    )
    expected = run_duckdb(messy_folder, streams_sql.STREAM_ANSWER_REQUESTS)
    assert_same_table(answers_df.toArrow(), expected)
