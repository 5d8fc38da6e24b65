"""CSV records that many tasks read, against Python's own reader. All field texts are made up."""

import csv
import random

import pytest

from hirepulse.sources.csvrecords import block_table, file_lines, read_csv_text


@pytest.fixture()
def small_blocks(spark):
    sizes = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1"}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    yield
    for key in sizes:
        spark.conf.unset(key)


def write(path, rows, end):
    with open(path, "w", newline="") as f:
        csv.writer(f, lineterminator=end).writerows([("id", "a `name`", "note"), *rows])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("pieces", [["x", ",", " ", "é"], ["x", ",", '"', "\n", "\n\n", " ", "é", "a long piece of text " * 9]])
def test_records_equal_those_of_a_sequential_reader(spark, scratch, small_blocks, end, pieces):
    rng, want = random.Random(5), []
    for name in ("one", "two"):
        rows = [(str(i), "".join(rng.choices(pieces, k=rng.randint(1, 6))), f"{name}{i}") for i in range(150)]
        write(f"{scratch}/{name}.csv", rows, end)
        want += rows
    assert block_table(file_lines(spark, scratch)).count() > 20
    read = read_csv_text(spark, scratch)
    assert read.columns == ["id", "a `name`", "note"]
    assert sorted(tuple(r) for r in read.collect()) == sorted(want)


def test_a_file_with_a_header_alone_has_no_records(spark, scratch):
    write(f"{scratch}/none.csv", [], "\n")
    assert read_csv_text(spark, scratch).collect() == []
