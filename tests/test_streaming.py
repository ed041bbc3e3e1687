"""Each stream runs in micro-batches and fails once after a batch is written but before its checkpoint commit.

All PII and malformed lines in these tests are synthetic.
"""

from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from lakeload.jobs.score_load import REJECTED_LINES
from lakeload.jobs.serving_export import get_serving_table
from lakeload.session import create_small_df
from lakeload.sources.datasets import UPDATES_SCHEMA
from lakeload.sources.deliveries import LINES_SCHEMA
from lakeload.sources.manifest import read_from_manifest
from lakeload.streaming import progress as progress_module
from lakeload.streaming.profile import start_profile_stream, get_profile_table
from lakeload.streaming.progress import (
    Progress,
    read_inbox_stream,
    with_state_partitions,
)
from lakeload.streaming.responses import (
    MALFORMED_RESPONSES,
    read_line_stream,
    start_flatten_stream,
    start_hourly_counts_stream,
    get_hourly_table,
)
from lakeload.streaming.scores import start_load_stream, start_serving_stream
from lakeload.streaming.scrub import MALFORMED_COUNTS_PATH, start_scrub_stream
from tests.awkward_data import make_response_json
from tests.support import (
    OCT_5,
    OCT_12,
    OCT_19,
    SCORE_HEADER,
    to_multiset,
    make_bureau_tables,
    scores,
    read_serving_rows,
    make_updates_df,
    write_file,
)

MIDNIGHT, HOUR = 1665532800000, 3_600_000


@dataclass(frozen=True)
class FailAfterWrite(Progress):
    def start(self, stream_df, write_batch, output_mode="append"):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return super().start(stream_df, write_then_fail, output_mode)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def catch_up(tmp_path):
    """Return a helper that runs ``start_query(config)`` until all available input is processed."""

    def run(start_query, inject_failure=False):
        checkpoint_dir = str(tmp_path / "progress")
        if inject_failure:
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_query(FailAfterWrite(checkpoint_dir)).awaitTermination()
        start_query(Progress(checkpoint_dir)).awaitTermination()

    return run


def test_scrub_stream_writes_records_exactly_once(spark, inbox, catch_up, tmp_path):
    make_bureau_tables(spark, ["id,City,n"], ["City,other,n"])[0].write.parquet(
        f"{tmp_path}/files"
    )
    output_path = f"{tmp_path}/out"

    def start_query(config):
        return start_scrub_stream(
            read_inbox_stream(spark, str(inbox), "parquet", LINES_SCHEMA),
            f"{tmp_path}/files",
            output_path,
            config,
        )

    lines_df = create_small_df(
        spark,
        [(1, 0, "a,Nowhere,01"), (2, 1, 'Nowhere,"b,c",2'), (3, 1, "cut")],
        LINES_SCHEMA,
    )
    for inject_failure in (False, True):
        lines_df.write.mode("append").parquet(str(inbox))
        catch_up(start_query, inject_failure)
    first_df, second_df = (
        spark.read.csv(f"{output_path}/file_id={n}", header=True).drop("increment")
        for n in (0, 1)
    )
    assert (first_df.columns, to_multiset(first_df)) == (
        ["id", "n"],
        to_multiset([("a", "01")] * 2),
    )
    assert (second_df.columns, to_multiset(second_df)) == (
        ["other", "n"],
        to_multiset([("b,c", "2")] * 2),
    )
    assert to_multiset(
        spark.read.parquet(f"{output_path}/{MALFORMED_COUNTS_PATH}")
    ) == to_multiset([(0, 0, 0), (0, 0, 1), (1, 1, 0), (1, 1, 1)])


def test_late_arriving_file_does_not_overwrite_newer_data(spark, lake, inbox, catch_up):
    def start_query(config):
        return start_load_stream(lake, str(inbox), config)

    seconds_per_year = 365 * 86_400
    write_file(
        inbox / "newer.csv",
        SCORE_HEADER,
        "a,,20221012",
        "b,2,20221012",
        received=20 * seconds_per_year,
    )
    catch_up(start_query)
    write_file(
        inbox / "older.csv",
        SCORE_HEADER,
        "a,1,20221012",
        "c,1,20221012",
        "cut",
        received=10 * seconds_per_year,
    )
    write_file(
        inbox / "newest.csv",
        SCORE_HEADER,
        "b,3,20221012",
        received=30 * seconds_per_year,
    )
    catch_up(start_query, inject_failure=True)
    expected = [("a", None, OCT_12), ("b", 3, OCT_12), ("c", 1, OCT_12)]
    assert to_multiset(read_from_manifest(lake.scores_by_path())) == to_multiset(
        expected
    )
    assert spark.read.parquet(lake.quarantine_path(REJECTED_LINES)).count() == 1
    assert to_multiset(
        lake.score_origins().read().select("member_uuid")
    ) == to_multiset("abc")

    lake.scores_by_path().truncate()
    write_file(
        inbox / "oldest.csv",
        SCORE_HEADER,
        "a,4,20221012",
        received=5 * seconds_per_year,
    )
    catch_up(start_query)
    assert to_multiset(lake.scores_by_path().read()) == to_multiset([("a", 4, OCT_12)])


def test_multipart_delivery_is_validated_in_a_single_micro_batch(
    lake, inbox, catch_up, monkeypatch, tmp_path
):
    monkeypatch.setattr(progress_module, "FILES_PER_INCREMENT", 1)
    write_file(
        inbox / "folder/part-00000.csv", SCORE_HEADER, "a,1,20221012", "b,1,20221012"
    )
    write_file(inbox / "folder/part-00001.csv", SCORE_HEADER, "a,2,20221012")
    catch_up(lambda config: start_load_stream(lake, str(inbox), config))
    assert to_multiset(lake.scores_by_path().read()) == to_multiset([("b", 1, OCT_12)])
    assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) == 1


def test_stale_update_does_not_overwrite_newer_update(spark, database, inbox, catch_up):
    get_serving_table(database).upsert(
        scores(spark, ("a", 0, OCT_5), ("b", 0, OCT_5), ("c", 0, OCT_5))
    )
    batches = [
        [(5, OCT_19, "a", None, OCT_5), (9, OCT_12, "b", 1, OCT_5)],
        [
            (8, OCT_12, "a", 2, OCT_5),
            (10, OCT_12, "b", 2, OCT_5),
            (11, OCT_12, None, 2, OCT_5),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        make_updates_df(spark, *rows).write.mode("append").parquet(str(inbox))
        stream_df = read_inbox_stream(spark, str(inbox), "parquet", UPDATES_SCHEMA)
        catch_up(
            lambda config: start_serving_stream(stream_df, database, config),
            inject_failure=batch_id == 1,
        )
    assert read_serving_rows(database) == to_multiset(
        [("a", None, OCT_5), ("b", 2, OCT_5), ("c", 0, OCT_5)]
    )


def test_flatten_stream_deduplicates_retried_responses(spark, lake, inbox, catch_up):
    def start_query(config):
        return start_flatten_stream(lake, read_line_stream(spark, str(inbox)), config)

    retried_responses = [
        make_response_json(MIDNIGHT, "a"),
        make_response_json(None, None, None),
    ]
    write_file(inbox / "1.json", *retried_responses, *retried_responses, "{")
    catch_up(start_query)
    write_file(
        inbox / "2.json",
        *retried_responses,
        make_response_json(MIDNIGHT - 7 * 24 * HOUR, "late"),
        "{",
        "[]",
        "",
    )
    catch_up(start_query, inject_failure=True)
    stored_df = spark.sql(
        f"SELECT external_entity_id, request_date FROM {lake.database}.mla_status"
    )
    assert to_multiset(stored_df) == to_multiset(
        [("a", OCT_12), (None, None), ("late", OCT_5)]
    )
    assert to_multiset(
        spark.read.parquet(lake.quarantine_path(MALFORMED_RESPONSES))
    ) == to_multiset([(1, 0), (2, 1)])


def test_late_response_is_counted_in_its_event_time_window(
    spark, lake, inbox, catch_up, tmp_path
):
    def start_query(config):
        return start_hourly_counts_stream(
            lake, read_line_stream(spark, str(inbox)), config
        )

    far_future_ms = MIDNIGHT + 9000 * HOUR
    write_file(
        inbox / "1.json",
        make_response_json(MIDNIGHT),
        make_response_json(MIDNIGHT + HOUR),
        make_response_json(far_future_ms, alert_codes=None),
    )
    catch_up(start_query)
    write_file(
        inbox / "2.json",
        make_response_json(MIDNIGHT + HOUR - 1, alert_codes=[None]),
        make_response_json(None),
    )
    catch_up(start_query, inject_failure=True)
    hourly_df = (
        get_hourly_table(lake)
        .read()
        .selectExpr("unix_millis(hour_start)", "* EXCEPT (hour_start, request_date)")
    )
    assert to_multiset(hourly_df) == to_multiset(
        [(MIDNIGHT, 2, 1, 0), (MIDNIGHT + HOUR, 1, 1, 0), (far_future_ms, 1, 0, 1)]
    )
    assert (
        len(list(tmp_path.glob("progress/state/0/[0-9]*")))
        == progress_module.STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_state_partitions_are_set_on_an_isolated_session(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "12345"})
    stream_session = with_state_partitions(
        read_line_stream(spark, str(tmp_path)), 5
    ).sparkSession
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (stream_session, spark)
    ] == ["5", "8"]
    assert stream_session.conf.get("spark.sql.files.maxPartitionBytes") == "12345"


def test_profile_updates_incrementally_without_rereading_processed_files(
    spark, inbox, catch_up, tmp_path
):
    schema = "day date, fare double"

    def start_query(config):
        stream_df = read_inbox_stream(spark, str(inbox), "parquet", schema)
        return start_profile_stream(
            stream_df, "day", "month", f"{tmp_path}/out", config
        )

    create_small_df(
        spark, [(OCT_5, 1.0), (OCT_12, None), (None, 7.0)], schema
    ).write.parquet(str(inbox))
    catch_up(start_query)
    for processed_file in inbox.glob("*.parquet"):
        processed_file.write_bytes(b"damaged on purpose")
    create_small_df(
        spark, [(OCT_19, n) for n in (3.0, 5.0, float("nan"))], schema
    ).write.mode("append").parquet(str(inbox))
    catch_up(start_query, inject_failure=True)
    assert to_multiset(
        get_profile_table(spark, f"{tmp_path}/out", "month").read()
    ) == to_multiset(
        [
            (OCT_5.replace(day=1), "fare", 5, 1, 1.0, 5.0, 3.0, 2.0),
            (None, "fare", 1, 0, 7.0, 7.0, 7.0, None),
        ]
    )
