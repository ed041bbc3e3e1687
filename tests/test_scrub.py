"""Tests for the scrub job and its privacy checks. All PII is synthetic test data."""

import pytest

from lakeload.errors import OutputExists
from lakeload.jobs.scrub import output_path, scrub
from lakeload.operators.privacy import (
    PII_COLUMNS,
    DenyList,
    audit_headers,
    drop_columns,
    find_leaks,
)
from lakeload.session import create_small_df
from lakeload.sources.deliveries import find_deliveries
from tests.support import (
    to_multiset,
    make_feed,
    get_file_mtimes,
    read_part_lines,
    to_local_path,
    write_file,
)


@pytest.mark.parametrize(
    ("path", "output"),
    [
        ("a.csv.d/b.csv", "a.csv.d/b-nopii"),
        ("c", "c-nopii"),
        ("d.csv.csv", "d.csv-nopii"),
    ],
)
def test_output_path_replaces_only_final_extension(path, output):
    assert output_path(path) == output


def test_copies_retained_fields_verbatim_and_counts_malformed_lines(spark, tmp_path):
    source = write_file(
        tmp_path / "in.csv",
        "id,zip code,ZipCode,Address,note,CITY",
        '#01234,00001, 2 ,"1 Way, Rear","x ""q"", y",Nowhere',
        "2,00001,,1 Way, Rear,shifted,Nowhere",
        '3,00001,,"1 Way,unclosed,Nowhere',
        "",
    )
    [result] = scrub(spark, source).written
    assert read_part_lines(tmp_path / "in-nopii") == [
        "id,ZipCode,note",
        '#01234, 2 ,"x ""q"", y"',
    ]
    assert (result.kept.names, result.record_count, result.malformed_count) == (
        ["id", "ZipCode", "note"],
        1,
        2,
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in-nopii", "in.csv"]

    scrub(spark, result.output)
    assert read_part_lines(tmp_path / "in-nopii-nopii") == read_part_lines(
        tmp_path / "in-nopii"
    )


def test_files_with_same_output_columns_are_parsed_with_own_header(spark, tmp_path):
    write_file(tmp_path / "a.csv", "id,City,n", "a,Nowhere,1")
    write_file(tmp_path / "b.csv", "State,id,n,City", "ZZ,b,2,Nowhere")
    scrub(spark, str(tmp_path))
    assert [read_part_lines(tmp_path / f"{name}-nopii") for name in "ab"] == [
        ["id,n", "a,1"],
        ["id,n", "b,2"],
    ]


def test_file_without_records_produces_header_only_output(spark, tmp_path):
    [result] = scrub(spark, write_file(tmp_path / "in.csv", "id,City")).written
    assert (read_part_lines(result.output), result.record_count) == (["id"], 0)


def test_large_file_is_written_as_multiple_parts_with_headers(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    [result] = scrub(
        spark,
        write_file(tmp_path / "in.csv", "City,id,x", *(f"c,{n}," for n in range(600))),
    ).written
    assert len(list(to_local_path(result.output).glob("part-*"))) > 3
    assert to_multiset(spark.read.csv(result.output, header=True)) == to_multiset(
        (str(n), None) for n in range(600)
    )


def test_existing_output_raises_before_any_write(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        write_file(tmp_path / name, "id,City", "1,x")
    (tmp_path / "b-nopii").mkdir()
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(OutputExists, match="b-nopii"):
        scrub(spark, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_output_path_collision_raises(spark, tmp_path):
    for name in ("a.csv", "a"):
        write_file(tmp_path / name, "id", "1")
    with pytest.raises(OutputExists, match="several"):
        scrub(spark, str(tmp_path))


def test_custom_output_root_preserves_relative_paths_and_arrival_order(spark, tmp_path):
    write_file(tmp_path / "raw/2022/a.csv", "id,City", received=20)
    write_file(tmp_path / "raw/b.csv", "id,City", received=10)
    scrub(spark, str(tmp_path / "raw"), str(tmp_path / "clean"))
    scrubbed_paths = [
        to_local_path(delivery.path)
        for delivery in find_deliveries(spark, str(tmp_path / "clean"))
    ]
    assert scrubbed_paths == [
        tmp_path / "clean/b-nopii",
        tmp_path / "clean/2022/a-nopii",
    ]


def test_outputs_preserve_source_order_when_arrival_times_tie(spark, tmp_path):
    for name in ("a-redo.csv", "a.csv"):
        write_file(tmp_path / name, "id,City", received=10)
    source_paths = [delivery.path for delivery in find_deliveries(spark, str(tmp_path))]
    scrubbed_deliveries = find_deliveries(spark, *scrub(spark, str(tmp_path)).outputs)
    assert [delivery.path for delivery in scrubbed_deliveries] == list(
        map(output_path, source_paths)
    )


def test_strict_mode_rejects_file_with_renamed_pii_column(spark, tmp_path):
    header = ",".join(["id", *PII_COLUMNS])
    write_file(tmp_path / "sound.csv", header.upper(), "1" + ",x" * 9)
    write_file(
        tmp_path / "respelled.csv",
        header.replace("Zip Code", "ZipCode"),
        "2" + ",x" * 9,
    )
    report = scrub(spark, str(tmp_path), strict=True)
    assert {
        to_local_path(path).name: missing for path, missing in report.refused.items()
    } == {"respelled.csv": ["Zip Code"]}
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "respelled.csv",
        "sound-nopii",
        "sound.csv",
    ]


def test_resume_skips_completed_outputs_and_rewrites_partial_outputs(spark, tmp_path):
    def raise_interrupt(_):
        raise KeyboardInterrupt

    for received, name in enumerate("abc"):
        write_file(
            tmp_path / f"{name}.csv",
            "id,City,n",
            f"{name},x,1",
            f"{name},x,1",
            received=received,
        )
    with pytest.raises(KeyboardInterrupt):
        scrub(spark, str(tmp_path), on_finished=raise_interrupt, parallel_moves=1)
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == ["a-nopii"]
    completed_mtimes = get_file_mtimes(tmp_path / "a-nopii")
    write_file(tmp_path / "b-nopii/part-00000.csv", "id,n", "b,1")

    report = scrub(spark, str(tmp_path), resume=True)
    assert (len(report.finished), len(report.written)) == (1, 2)
    assert get_file_mtimes(tmp_path / "a-nopii") == completed_mtimes
    for name in "abc":
        assert read_part_lines(tmp_path / f"{name}-nopii") == [
            "id,n",
            f"{name},1",
            f"{name},1",
        ]
    assert scrub(spark, str(tmp_path), resume=True).written == []


@pytest.mark.parametrize(
    ("member", "received"), [("2", 20), ("2", 5), ("22", 10), ("2", 10)]
)
def test_resume_reprocesses_changed_source(spark, tmp_path, caplog, member, received):
    source = write_file(tmp_path / "a.csv", "id,City", "1,x", received=10)
    scrub(spark, source)
    scrub(spark, source, resume=True)
    assert "has changed" not in caplog.text
    scrub(
        spark,
        write_file(tmp_path / "a.csv", "id,City", f"{member},x", received=received),
        resume=True,
    )
    assert "a.csv has changed" in caplog.text
    assert read_part_lines(tmp_path / "a-nopii") == ["id", member]


def test_drops_quoted_pii_columns_and_keeps_other_names_verbatim(spark, tmp_path):
    header = ",".join(
        ['"Note, ""free"" text"', *(f'"{name}"' for name in PII_COLUMNS), "id"]
    )
    [result] = scrub(
        spark,
        write_file(tmp_path / "in.csv", header, "n" + ",x" * 9 + ",1"),
        strict=True,
    ).written
    assert read_part_lines(result.output) == ['"Note, ""free"" text",id', "n,1"]
    assert result.kept.names == ['Note, "free" text', "id"]


def test_rejects_header_with_malformed_quoting(spark, tmp_path):
    report = scrub(spark, write_file(tmp_path / "in.csv", '"id", "Last Name"', "1,Doe"))
    assert (len(report.refused), report.outputs) == (1, [])


def test_per_file_counts_are_exact_across_tasks(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for n in range(12):
        write_file(
            tmp_path / f"{n}.csv", "id,City", *["1,x", "cut", "2,x"] * 7 * n, received=n
        )
    counts = [
        (result.record_count, result.malformed_count)
        for result in scrub(spark, str(tmp_path)).written
    ]
    assert counts == [(14 * n, 7 * n) for n in range(12)]


@pytest.mark.parametrize("split_bytes", [200, 1 << 20])
def test_embedded_bom_is_preserved_at_any_split_size(
    spark, tmp_path, settings, split_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    values = [f"\ufeff{n}\x85\U0001f600" for n in range(400)]
    source = write_file(
        tmp_path / "in.csv", "\ufeffid,City", *(f"{value},x" for value in values)
    )
    [result] = scrub(spark, source).written
    assert sorted(
        line for line in read_part_lines(result.output) if line != "id"
    ) == sorted(values)


def test_drop_columns_is_case_insensitive(spark):
    df = create_small_df(
        spark, [], "`zip code` string, ZipCode string, `a.b` map<string, int>"
    )
    assert drop_columns(df).columns == ["ZipCode", "a.b"]


def test_audit_counts_values_exposed_by_renamed_pii_column(spark):
    feed = make_feed(
        spark, ["zip code,Zip_Code,ZipCode,id", "1,2,3,a", '1,"",3,b', "1,2,3"]
    )
    assert to_multiset(
        audit_headers(feed, DenyList(("Zip Code", "City")))
    ) == to_multiset(
        [
            (0, "Zip Code", True, "Zip_Code", 1, False),
            (0, "City", False, None, 0, False),
        ]
    )


def test_detects_ssn_at_end_of_long_field_but_not_inside_longer_number(spark):
    notes = [
        "x" * 100_000 + "000-12-3456",
        "1000-12-3456",
        "000-12-34567",
        "00-12-3456",
        "9-000-12-3456-9",
    ]
    feed = make_feed(
        spark,
        ["Social Security Number,note", *(f"000-00-0000,{note}" for note in notes)],
    )
    assert to_multiset(find_leaks(feed)) == to_multiset([(0, 2, "note", 2, 0)])
