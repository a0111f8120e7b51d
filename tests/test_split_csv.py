"""Tests for parsing a single CSV file in parallel across tasks. All malformed data is synthetic."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from natalens.sources import split_csv
from natalens.sources.delimited import read_csv
from tests.support import configured, collect_sorted_rows


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(split_csv, "LINES_PER_STRETCH", 50)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "40000"}):
        yield


def write(path: Path, text: str) -> str:
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path)


def generate_filler_lines(num_lines: int = 3_000) -> str:
    return "".join(
        f"{index},{random.Random(index).random()}\n" for index in range(num_lines)
    )


@pytest.mark.parametrize(
    ("name", "line_end", "escape"),
    [("t.csv.gz", "\n", '"'), ("t.csv", "\r\n", '"'), ("t.csv.gz", "\r\n", "\\")],
)
def test_file_with_quoted_line_breaks_is_parsed_in_parallel(
    spark, small_tasks, tmp_path, name, line_end, escape
):
    def quote_field(text: str | None) -> str:
        return "NA" if text is None else f'"{text.replace('"', escape + '"')}"'

    rng = random.Random(0)
    fragments = [
        "a",
        "é",
        " ",
        ",",
        '"',
        "#",
        "\r",
        "\n",
        "\r\n",
        '\n"n","text"\n',
        "word",
        "other words",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(6_000)]
    rows = list(enumerate([*texts, None, "", "over many stretches\n" * 400, "last"]))
    path = write(
        tmp_path / name,
        line_end.join(
            ['"n","text"', "", *(f"{n},{quote_field(text)}" for n, text in rows)]
        ),
    )

    parsed_df = read_csv(spark, path, "n int, text string", escape=escape)

    assert collect_sorted_rows(parsed_df) == rows
    partition_counts = parsed_df.groupBy(F.spark_partition_id()).count().collect()
    assert len(partition_counts) >= 4
    assert max(count for _, count in partition_counts) < len(rows) / 2


@pytest.mark.parametrize("lines_per_stretch", [1, 3])
def test_records_are_reassembled_across_chunk_boundaries(
    spark, tmp_path, monkeypatch, lines_per_stretch
):
    monkeypatch.setattr(split_csv, "LINES_PER_STRETCH", lines_per_stretch)
    rng = random.Random(1)
    rows = [
        (n, *("".join(rng.choices('ab,"\n\n', k=rng.randrange(1, 6))) for _ in "xy"))
        for n in range(300)
    ]
    lines = (
        ",".join([str(n), *(f'"{text.replace('"', '""')}"' for text in texts)])
        for n, *texts in rows
    )
    path = write(tmp_path / "t.csv.gz", "\n".join(["n,x,y", *lines]))
    monkeypatch.setattr(split_csv, "is_lopsided", lambda *_: True)
    assert (
        collect_sorted_rows(read_csv(spark, path, "n int, x string, y string")) == rows
    )


def test_read_without_schema_normalizes_headers_and_keeps_values_as_strings(
    spark, small_tasks, tmp_path
):
    path = write(
        tmp_path / "t.csv.gz",
        '\ufeff"CÓDIGO","a,b"\n007,\\NA\nNA, x \n,""\n' + generate_filler_lines(),
    )
    chunked_df = read_csv(spark, path)
    assert not chunked_df.inputFiles()[0].endswith(".gz")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "128m"}):
        single_task_df = read_csv(spark, path)
    assert (
        chunked_df.dtypes
        == single_task_df.dtypes
        == [("codigo", "string"), ("a_b", "string")]
    )
    assert collect_sorted_rows(chunked_df) == collect_sorted_rows(single_task_df)


@pytest.mark.parametrize(
    ("start", "complaint"),
    [
        ("x,n\n", "header of .* is x, n"),
        ('n,x\n1,"open\n', "t.csv.gz ends inside"),
        ("n,x\n1,2,3\n", "MALFORMED"),
    ],
)
def test_malformed_file_raises(spark, small_tasks, tmp_path, start, complaint):
    with pytest.raises(Exception, match=complaint):
        read_csv(
            spark,
            write(tmp_path / "t.csv.gz", start + generate_filler_lines()),
            "n int, x string",
        ).collect()


def test_balanced_or_small_inputs_are_not_flagged_as_skewed(
    spark, small_tasks, tmp_path
):
    text = "n,x\n" + generate_filler_lines()
    part_files = [
        write(tmp_path / f"{n}.csv.gz", text)
        for n in range(2 * spark.sparkContext.defaultParallelism)
    ]
    assert split_csv.is_lopsided(spark, part_files[0])
    assert not split_csv.is_lopsided(spark, str(tmp_path))
    assert not split_csv.is_lopsided(
        spark, write(tmp_path / "small.csv.gz", "n,x\n1,2\n")
    )
