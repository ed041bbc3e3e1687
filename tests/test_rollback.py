import random

import pytest

from lakeload.errors import NoInput
from lakeload.jobs import rollback
from lakeload.jobs.rollback import roll_back_deliveries
from lakeload.jobs.score_load import load_by_path
from lakeload.jobs.scrub import scrub
from lakeload.operators.merge import merge_into
from lakeload.sources.manifest import read_from_manifest
from tests.support import (
    OCT_5,
    OCT_12,
    OCT_19,
    SCORE_HEADER,
    to_multiset,
    get_file_mtimes,
    scores,
    write_file,
)

INITIAL_ROWS = [
    ("a", 1, OCT_12),
    ("a", None, OCT_12),
    ("b", 2, OCT_12),
    ("a", 3, OCT_5),
    (None, 4, OCT_12),
    ("c", 5, None),
]


def reference_load(rows, deliveries):
    for scores_by_key in deliveries:
        new_keys = scores_by_key.keys() - {(member, day) for member, _, day in rows}
        rows = [
            (member, scores_by_key.get((member, day), score), day)
            for member, score, day in rows
        ]
        rows += [(member, scores_by_key[member, day], day) for member, day in new_keys]
    return to_multiset(rows)


@pytest.fixture
def table(spark, lake):
    scores_table = lake.scores_by_path()
    scores_table.append(scores(spark, *INITIAL_ROWS))
    return scores_table


@pytest.fixture
def wrong(tmp_path):
    return write_file(
        tmp_path / "bronze/wrong.csv",
        SCORE_HEADER,
        "a,9,20221012",
        "b,9,20221012",
        "new,9,20221019",
    )


def test_rollback_matches_loading_only_remaining_deliveries(lake, table, tmp_path):
    rng, deliveries = random.Random(1), {}
    keys = [(member, day) for member in "abcde" for day in (OCT_5, OCT_12, OCT_19)]
    for n in range(5):
        scores_by_key = {
            key: rng.choice([None, 1, 2, 3]) for key in rng.sample(keys, 7)
        }
        lines = (
            f"{member},{score or ''},{day:%Y%m%d}"
            for (member, day), score in scores_by_key.items()
        )
        deliveries[
            write_file(tmp_path / f"{n}.csv", SCORE_HEADER, *lines, received=n % 3)
        ] = scores_by_key
    paths = list(deliveries)
    load_by_path(lake, *paths[:3], keep_history=True)
    load_by_path(lake, *paths[3:])
    for rollback_paths in ([paths[1], paths[4]], [paths[3]], [paths[0], paths[2]]):
        roll_back_deliveries(lake, *rollback_paths)
        deliveries = {
            path: scores_by_key
            for path, scores_by_key in deliveries.items()
            if path not in rollback_paths
        }
        assert (
            to_multiset(table.read())
            == to_multiset(read_from_manifest(table))
            == reference_load(INITIAL_ROWS, deliveries.values())
        )
    assert lake.load_history().read().isEmpty()


def test_rolls_back_scrubbed_delivery_by_source_path_without_rewriting_other_partitions(
    spark, lake, table, wrong
):
    partition_mtimes = get_file_mtimes(f"{table.path}/trade_date={OCT_5}")
    load_by_path(lake, *scrub(spark, wrong).outputs, keep_history=True)
    assert roll_back_deliveries(lake, wrong) == {str(OCT_12), str(OCT_19)}
    assert to_multiset(read_from_manifest(table)) == to_multiset(INITIAL_ROWS)
    assert get_file_mtimes(f"{table.path}/trade_date={OCT_5}") == partition_mtimes

    lake_mtimes = get_file_mtimes(lake.path())
    assert roll_back_deliveries(lake, wrong, "unknown.csv") == set()
    assert get_file_mtimes(lake.path()) == lake_mtimes


def test_interrupted_rollback_resumes_and_preserves_updates_from_other_jobs(
    spark, lake, table, wrong, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    for _ in range(2):
        load_by_path(lake, wrong, keep_history=True)
    merge_into(table, scores(spark, ("b", 7, OCT_12)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(rollback, "publish_manifest", raise_interrupt)
        roll_back_deliveries(lake, wrong)
    roll_back_deliveries(lake, wrong)
    assert to_multiset(read_from_manifest(table)) == reference_load(
        INITIAL_ROWS, [{("b", OCT_12): 7}]
    )


def test_rollback_without_load_history_raises(lake, wrong):
    load_by_path(lake, wrong)
    with pytest.raises(NoInput, match="without a history"):
        roll_back_deliveries(lake, wrong)
