"""Tests for the CSV reader. The edge-case and malformed files are synthetic."""

import csv
import io
import random
from uuid import uuid4

import pytest

from martwright.operators.frames import create_literal_df
from martwright.sources import csv_records
from martwright.sources.csv_files import (
    NULL_MARKERS,
    RECORD_ORDER,
    MalformedCsv,
    read_csv,
    read_header,
    read_records,
    write_csv,
)
from martwright.storage.files import FileSystem
from martwright.storage.scratch import ScratchDir
from tests.support import (
    assert_same_frames,
    get_query_plan,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture
def read_text(spark, tmp_path):
    def read(text, **options):
        path = tmp_path / "week [1] of 2024.csv"
        path.write_bytes(text.encode())
        return read_csv(spark, str(path), ScratchDir(spark), **options)

    return read


def make_edge_case_records(count, seed):
    rng = random.Random(seed)
    tokens = [
        "é",
        "🙂",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\n\n",
        "\r",
        "\r\n",
        '\n"',
        '",',
        "#",
    ]

    def generate_field():
        return "".join(rng.choices(tokens, k=rng.choice([1, 2, 5, 40])))

    return [
        (f"{index:05d}", generate_field(), generate_field()) for index in range(count)
    ]


def test_header_names_are_trimmed_and_lowercased(read_text):
    df = read_text('\ufeff" ZIP",Id \r\n01037, 7 \r\n')
    assert df.columns == ["zip", "id"]
    assert collect_sorted_rows(df) == [("01037", " 7 ")]


def test_quoted_and_unquoted_null_markers_become_null(read_text):
    lines = [f'{marker},"{marker}"' for marker in NULL_MARKERS]
    df = read_text("\n".join(["a,b", *lines, "na, NA"]))
    assert collect_sorted_rows(df) == [(None, None)] * len(lines) + [("na", " NA")]


def test_short_records_are_null_padded_and_empty_lines_skipped(read_text):
    df = read_text("\na,b,c\n\n1\n\r\n1,2,3\\\n")
    assert collect_sorted_rows(df) == [("1", None, None), ("1", "2", "3\\")]


def test_record_matching_header_is_preserved(read_text):
    assert collect_sorted_rows(read_text("a,b\n1,2\na,b\n")) == [("1", "2"), ("a", "b")]


def test_quote_in_unquoted_field_is_literal(read_text):
    assert collect_sorted_rows(read_text('a,b\n5" nail,x\ny,z\n')) == [
        ('5" nail', "x"),
        ("y", "z"),
    ]


def test_single_line_records_are_read_without_shuffle(read_text):
    assert "Exchange" not in get_query_plan(read_text('a,b\n"1,5",2\n'))


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("a,b\n1,2,3\n", "surplus fields"), ('a,b\n1,"2\n3,4\n', "unclosed quote")],
)
def test_rejects_malformed_record(read_text, text, complaint):
    with pytest.raises(Exception, match=complaint):
        read_text(text).collect()


@pytest.mark.parametrize("text", ["", "a,A \n", "a,,b\n"])
def test_rejects_invalid_header(read_text, text):
    with pytest.raises(MalformedCsv):
        read_text(text)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_inside_quoted_fields_preserve_records_and_order(
    read_text, set_conf, line_end
):
    set_conf("spark.sql.files.maxPartitionBytes", 97)
    records = make_edge_case_records(60, seed=len(line_end))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([("id", "a", "b"), *records])
    df = (
        read_text(buffer.getvalue(), ordered=True)
        .orderBy(RECORD_ORDER)
        .drop(RECORD_ORDER)
    )
    assert [tuple(row) for row in df.collect()] == records


def test_part_files_round_trip(spark, tmp_path):
    records = [*make_edge_case_records(50, seed=3), ("long", "x\n" * 20_000, None)]
    df = create_literal_df(spark, records, "id string, a string, b string")
    write_csv(df.repartition(3), str(tmp_path / "table.csv"))
    assert_same_frames(
        read_csv(spark, str(tmp_path / "table.csv"), ScratchDir(spark)), df
    )


def test_only_part_files_with_multiline_fields_are_copied(spark, tmp_path):
    part_files = {
        "part-0.csv": "a\n" + "plain\n" * 50,
        "part 1 é.csv": 'a\n"two\nlines"\n',
    }
    df = read_csv(
        spark, write_files(tmp_path / "table.csv", part_files), ScratchDir(spark)
    )
    assert collect_sorted_rows(df) == [("plain",)] * 50 + [("two\nlines",)]
    parquet_copies = [file for file in df.inputFiles() if file.endswith(".parquet")]
    assert spark.read.parquet(*parquet_copies).count() < 10


@pytest.mark.parametrize(
    "name", ["_extra.csv", ".Week [1], é 5% #{x}.csv", "a.csv._COPYING_"]
)
def test_hidden_file_is_read_in_splits_without_copying(spark, tmp_path, set_conf, name):
    set_conf("spark.sql.files.maxPartitionBytes", 97)
    for count in (100, 150):
        values, scratch = [f"{index:03d}" for index in range(count)], ScratchDir(spark)
        (tmp_path / name).write_text("\n".join(["a", *values]))
        df = read_csv(spark, str(tmp_path / name), scratch)
        assert collect_sorted_rows(df) == [(value,) for value in values]
        assert df.rdd.getNumPartitions() > 1
        assert not FileSystem(spark, scratch.path("")).exists(scratch.path(""))


def test_hidden_files_with_same_name_do_not_collide_on_viewfs(spark, tmp_path):
    files = {
        "1/_a.csv": "a\none\n",
        "2/_a.csv": 'a\n"two\nlines"\n',
        "b.csv": "a\nthree\n",
    }
    write_files(tmp_path, files)
    mount_table = f"store-{uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./drops"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    headers = [
        read_header(spark, f"viewfs://{mount_table}/drops/{name}") for name in files
    ]
    records_df = read_records(spark, headers, ScratchDir(spark)).select(
        "source", "record"
    )
    assert collect_sorted_rows(records_df) == [
        (0, "one"),
        (1, '"two\nlines"'),
        (2, "three"),
    ]


def test_rejects_oversized_record_caused_by_stray_quotes(
    read_text, set_conf, monkeypatch
):
    set_conf("spark.sql.files.maxPartitionBytes", 200)
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 500)
    with pytest.raises(Exception, match="a quote stays open for too long"):
        read_text('a\n"stray\n' + "plain\n" * 200 + 'stray"\n').collect()
