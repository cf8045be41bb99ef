"""Tests that CSV reads and writes preserve data. All files, valid or malformed, are synthetic."""

import csv
import gzip
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from jetstrata.functions.csv_text import (
    field_count,
    parse_header,
    positional_names,
    split_fields,
    text_schema,
)
from jetstrata.session import (
    create_local_dataframe,
    run_concurrently,
    temporary_settings,
)
from jetstrata.sources.csv_files import (
    find_csv_files,
    list_csv_files,
    read_by_header,
    read_csv,
    write_csv,
)
from jetstrata.sources.landing import land_lines, land_rows
from jetstrata.sources.tables import SCHEMAS
from tests.compare import list_data_files, recorded_write_memory, rows
from tests.made_up import csv_line, write_text_files

FIVE_COLUMN_SCHEMA = text_schema(positional_names(5))


def generate_random_records(alphabet):
    rng = random.Random(1)
    return [
        [
            str(record_id),
            *("".join(rng.choices(alphabet, k=rng.randint(0, 3))) for _ in range(4)),
        ]
        for record_id in range(2000)
    ]


def count_projected_records(records):
    return Counter(tuple(field or None for field in record[::2]) for record in records)


def read_columns_a_and_b(spark, input_dir):
    def get_column_positions(header):
        return {name: header.index(name) if name in header else None for name in "ab"}

    return rows(
        read_by_header(
            spark, list_csv_files(spark, str(input_dir)), get_column_positions
        )
    )


def make_three_file_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "concat(id % 3, '.csv') AS file", "string(id) AS a", "'x' AS b"
    )


def test_unnamed_columns_get_positional_names():
    assert parse_header('a,"b,c",,') == ("a", "b,c", "_c2", "_c3")


def test_reads_each_file_using_its_own_header(spark, tmp_path):
    files = {
        "x.csv": ["a,b", "1,2"],
        "y.csv": ["b,c,a", "4,0,3"],
        "sub/z.csv": ["a", "5"],
    }
    assert read_columns_a_and_b(spark, write_text_files(tmp_path, files)) == [
        ("x.csv", "1", "2"),
        ("y.csv", "3", "4"),
        ("z.csv", "5", None),
    ]


def test_reads_headers_from_hadoop_only_filesystem(spark, tmp_path):
    write_text_files(
        tmp_path, {"x y.csv": ["", ",b,a", "0,2,1"], "z.csv": ["a", "5"], "void": []}
    )
    with temporary_settings(
        spark, {"fs.viewfs.mounttable.lake.link./in": tmp_path.as_uri()}
    ):
        actual = read_columns_a_and_b(spark, "viewfs://lake/in")
    assert actual == [("x y.csv", "1", "2"), ("z.csv", "5", None)]


def test_pads_short_rows_truncates_long_rows_and_skips_blank_lines(spark, tmp_path):
    write_text_files(tmp_path, {"x": ["a,b", "1", "", "2,3,4", "  ", '"",\\N', "a,b"]})
    actual = [record[1:] for record in read_columns_a_and_b(spark, tmp_path)]
    assert actual == [(None, "\\N"), ("1", None), ("2", "3"), ("a", "b")]


def test_handles_gzip_crlf_and_byte_order_marks(spark, tmp_path):
    (tmp_path / "x.csv.gz").write_bytes(gzip.compress(b"b,a\n2,1\n"))
    (tmp_path / "y.csv").write_bytes("a,b\r\n3,4\r\n".encode("utf-8-sig"))
    assert read_columns_a_and_b(spark, tmp_path) == [
        ("x.csv.gz", "1", "2"),
        ("y.csv", "3", "4"),
    ]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_csv_files(spark, [str(tmp_path / "absent.csv")])


def test_pruning_quoted_columns_does_not_shift_selected_columns(spark, tmp_path):
    records = generate_random_records('a," \\#')
    write_text_files(tmp_path, {"x.csv": list(map(csv_line, records))})
    result_df = read_csv(spark, [str(tmp_path)], FIVE_COLUMN_SCHEMA, header=False)
    assert Counter(
        rows(result_df.select("_c0", "_c2", "_c4"))
    ) == count_projected_records(records)


def test_round_trip_preserves_embedded_line_breaks(spark, tmp_path):
    records = generate_random_records('a," \\\r\n')
    path = str(tmp_path / "x.csv")
    write_csv(
        create_local_dataframe(spark, records, FIVE_COLUMN_SCHEMA.toDDL()),
        path,
        header=True,
    )
    result_df = read_csv(spark, [path], FIVE_COLUMN_SCHEMA, header=True, multiline=True)
    assert Counter(
        rows(result_df.select("_c0", "_c2", "_c4"))
    ) == count_projected_records(records)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_and_field_count_respect_csv_quoting(spark, quoting):
    records_by_line = {
        csv_line(record, quoting): record
        for record in generate_random_records('a," \\')
    }
    line_col = col("line")
    result_df = create_local_dataframe(
        spark, [(text,) for text in records_by_line], "line string"
    ).select(line_col, split_fields(line_col), field_count(line_col))
    assert rows(result_df) == sorted(
        (text, record, 5) for text, record in records_by_line.items()
    )


def test_land_lines_splits_large_file_into_ordered_parts_with_headers(spark, tmp_path):
    texts = [f"{i}, padded " for i in range(400)]
    lines = [(line_id, "x.csv", text) for line_id, text in enumerate(texts)][::-1]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lines_df = create_local_dataframe(spark, lines, SCHEMAS["flight_lines"])
        land_lines(lines_df, {"x.csv": "a,b"}, str(tmp_path))

    parts = [
        part.read_text().splitlines() for part in sorted(list_data_files(tmp_path))
    ]
    assert len(parts) > 1
    assert {part[0] for part in parts} == {"a,b"}
    assert [line for part in parts for line in part[1:]] == texts
    assert len(read_columns_a_and_b(spark, tmp_path)) == len(texts)


def test_land_rows_writes_interleaved_rows_to_bounded_parts_without_buffering(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("jetstrata.sources.landing._PART_ROWS", 40)
    file_names = ["0.csv", "1.csv", "2.csv"]
    output_dir = tmp_path / "bronze"
    with recorded_write_memory(spark, tmp_path) as memory_peaks:
        land_rows(make_three_file_df(spark, 300), "file", file_names, str(output_dir))

    assert memory_peaks == {0}
    parts = [part.read_text().splitlines() for part in list_data_files(output_dir)]
    assert {part[0] for part in parts} == {"a,b"}
    assert Counter(len(part) - 1 for part in parts) == {40: 6, 20: 3}
    assert read_columns_a_and_b(spark, output_dir) == sorted(
        (file_names[n % 3], str(n), "x") for n in range(300)
    )


def test_concurrent_land_rows_calls_leave_spark_conf_unchanged(spark, tmp_path):
    df = make_three_file_df(spark, 30)
    conf_before = spark.conf.getAll
    output_dirs = [str(tmp_path / name) for name in "abcd"]
    run_concurrently(
        spark, lambda path: land_rows(df, "file", ["0.csv"], path), output_dirs
    )
    assert spark.conf.getAll == conf_before
    assert len(read_columns_a_and_b(spark, tmp_path)) == 40


def test_land_lines_prevents_path_traversal_and_hidden_files(spark, tmp_path):
    file_names = ["../escape.csv", "..", "_hidden.csv"]
    output_dir = tmp_path / "bronze"
    lines = [(line_id, name, "1,2") for line_id, name in enumerate(file_names)]
    lines_df = create_local_dataframe(spark, lines, SCHEMAS["flight_lines"])
    land_lines(lines_df, dict.fromkeys(file_names, "a,b"), str(output_dir))
    assert list(tmp_path.iterdir()) == [output_dir]
    assert read_columns_a_and_b(spark, output_dir) == [
        (name, "1", "2") for name in sorted(file_names)
    ]
