import gzip

import pytest

from lakeload.errors import HeaderMismatch, NoInput
from lakeload.operators.score_lines import parse_score_records
from lakeload.session import create_small_df
from lakeload.sources.deliveries import (
    find_deliveries,
    read_csv,
    read_deliveries,
    write_csv,
)
from lakeload.sources.header import Header
from tests.support import OCT_12, SCORE_HEADER, to_multiset, to_local_path, write_file


def read_feed(spark, directory):
    return read_deliveries(spark, find_deliveries(spark, str(directory)))


def test_deliveries_are_ordered_by_arrival_time_then_path(spark, tmp_path):
    for name, received in {
        "a.csv": 30,
        "z/b": 10,
        "c.csv": 10,
        "d/part-00000": 5,
        "d/part-00001": 20,
    }.items():
        write_file(tmp_path / name, "x", received=received)
    write_file(tmp_path / "_hidden.csv", "x")
    write_file(tmp_path / "empty.csv")
    paths = [
        str(to_local_path(delivery.path).relative_to(tmp_path))
        for delivery in find_deliveries(spark, str(tmp_path))
    ]
    assert paths == ["c.csv", "z/b", "d", "a.csv"]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_file(tmp_path / "odd [name] 1+1%.csv", SCORE_HEADER, "a,1,20221012")
    (tmp_path / "windows.csv").write_bytes(
        "\ufefftrade_date,member uuid\r\n20221012,b\r\n".encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"\nVANTAGE_V3_SCORE,x,Member UUID\n3,,c")
    )
    records_df = parse_score_records(read_feed(spark, tmp_path)).select(
        "member_uuid", "vantage_v3_score", "trade_date"
    )
    assert to_multiset(records_df) == to_multiset(
        [("a", 1, OCT_12), ("b", None, OCT_12), ("c", 3, None)]
    )


def test_file_split_across_tasks_preserves_order_and_skips_only_first_line(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [text for n in range(200) for text in ("x,y", f"#{n},\\")]
    write_file(tmp_path / "long.csv", "x,y", *lines)
    assert [
        row.line_text
        for row in read_feed(spark, tmp_path).lines.orderBy("line_id").collect()
    ] == lines


def test_read_fails_if_part_file_headers_differ(spark, tmp_path):
    write_file(tmp_path / "folder/part-00000.csv", "a,b", "1,2")
    write_file(tmp_path / "folder/part-00001.csv", "b,a", "2,1")
    with pytest.raises(Exception, match="part-00001"):
        read_feed(spark, tmp_path).lines.collect()


def test_read_fails_if_file_changes_after_discovery(spark, tmp_path):
    deliveries = find_deliveries(
        spark, write_file(tmp_path / "a.csv", "a,b", "1,2", received=10)
    )
    write_file(tmp_path / "a.csv", "b,a", "2,1", received=20)
    with pytest.raises(Exception, match="a.csv has changed"):
        read_deliveries(spark, deliveries).lines.collect()


@pytest.mark.parametrize("text", ["a,,b", '"a","b,c"', 'a"b,""', '"', ""])
def test_literal_header_splits_on_every_comma(text):
    header = Header.literal(text)
    assert header.is_record and header.names == Header(header.text).names == text.split(
        ","
    )


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    with pytest.raises(NoInput):
        read_csv(spark, str(tmp_path))
    write_file(tmp_path / "1.csv", "a,b", "01,x")
    write_file(tmp_path / "2.csv", "A,B", "2,")
    assert to_multiset(read_csv(spark, str(tmp_path))) == to_multiset(
        [("01", "x"), ("2", None)]
    )
    assert to_multiset(read_csv(spark, str(tmp_path), infer_types=True)) == to_multiset(
        [(1, "x"), (2, None)]
    )
    write_file(tmp_path / "3.csv", "b,a", "y,3")
    with pytest.raises(HeaderMismatch, match="3.csv"):
        read_csv(spark, str(tmp_path))


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = (
        "01234",
        " padded ",
        'x "q", y',
        "back\\",
        "#",
        None,
        "two\nlines",
        "\r\n\r",
        '"\n"',
        "\ufeff",
    )
    rows = [(text, other) for text in texts for other in ("x", text)]
    write_csv(
        create_small_df(spark, rows, "`a b` string, c string"), str(tmp_path / "out")
    )
    assert to_multiset(read_csv(spark, str(tmp_path / "out"))) == to_multiset(rows)
