"""Tests for parsing, loading and merging delimited text. The malformed lines are synthetic."""

import gzip

import pytest

from tastemill.jobs import ingest
from tastemill.jobs.ingest import LineFormat
from tastemill.session import configured
from tastemill.sources import text
from tastemill.sources.dataset import SCHEMAS
from tastemill.sources.table import Table
from tests.support import crash_before, make_df, collect_sorted_tuples

RATING_LINES = {
    "1::10::5::1000": (1, 10, 5.0, 1000),
    "+1::007:: .5 ::-13::extra": (1, 7, 0.5, -13),
    "9223372036854775807::2::45E-1::2147483648": (2**63 - 1, 2, 4.5, 2**31),
    "1::2::4.::0::": (1, 2, 4.0, 0),
    "": "field_count",
    "1::2::3": "field_count",
    "x::y::3": "field_count",
    "1::2::3::": "ts",
    "1::2::3::4 ": "ts",
    "9223372036854775808::2::3::4": "user_id",
    "1:: 2::NaN::4": "item_id",
    "1:::2::3::4": "item_id",
    "1::2::NaN::4": "rating",
    "1::2::1e999::4": "rating",
    "1::2::4f::4": "rating",
}


@pytest.fixture
def write(tmp_path):
    def write_file(name, content):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        return str(path)

    return write_file


def test_parse_rating_lines_returns_values_or_first_error(spark):
    parsed = text.parse_rating_lines(
        make_df(spark, "line STRING", [(line,) for line in RATING_LINES])
    )
    actual = {
        row.line: row.reason or (row.user_id, row.item_id, row.rating, row.ts)
        for row in parsed.collect()
    }
    assert actual == RATING_LINES


def test_load_reads_directory_and_quarantines_malformed_lines_verbatim(
    spark, write, tmp_path, output
):
    write("in/a b+c.dat", "1|2|3|4\r\n bad|line \r\n1|2|3|4\r\n")
    write("in/b.dat.gz", gzip.compress(b"5|6|1.5|8"))
    loaded = ingest.load_ratings(
        spark, str(tmp_path / "in"), output, LineFormat(separator="|")
    )
    assert collect_sorted_tuples(loaded) == [
        (1, 2, 3.0, 4),
        (1, 2, 3.0, 4),
        (5, 6, 1.5, 8),
    ]
    quarantined = ingest.quarantine_table(spark, str(tmp_path / "in"), output).read()
    assert collect_sorted_tuples(quarantined.drop("source", "delivery")) == [
        ("a b+c.dat", "field_count", " bad|line ")
    ]


@pytest.mark.parametrize(
    ("load", "table"),
    [(ingest.load_ratings, "ratings"), (ingest.load_catalog, "catalog")],
)
def test_strict_load_reports_malformed_line_and_publishes_nothing(
    spark, write, output, load, table
):
    with pytest.raises(text.MalformedLineError, match=r"in\.dat.*'x::2::3::4'"):
        load(
            spark,
            write("in.dat", "1::2::3::4\nx::2::3::4\n"),
            output,
            LineFormat(strict=True),
        )
    assert not Table(spark, f"{output}/{table}").exists()
    assert (
        load(
            spark, write("in.dat", "1::2::3::4\n"), output, LineFormat(strict=True)
        ).count()
        == 1
    )


def test_load_requires_overwrite_to_replace_table(spark, write, output):
    ingest.load_catalog(spark, write("old.dat", "1::Old::Drama"), output)
    new_source = write("new.dat", "2::New::War")
    with pytest.raises(FileExistsError):
        ingest.load_catalog(spark, new_source, output)
    assert collect_sorted_tuples(
        ingest.load_catalog(spark, new_source, output, overwrite=True)
    ) == [(2, "New", "War")]


def test_load_catalog_keeps_last_line_per_item_across_file_splits(spark, write, output):
    source = write(
        "catalog.dat",
        "".join(f"{n % 3}::Take {5000 - n}::Drama\n" for n in range(3000)),
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4096,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert text.read_lines(spark, source).rdd.getNumPartitions() > 10
        titles = collect_sorted_tuples(
            ingest.load_catalog(spark, source, output).drop("genres")
        )
    assert titles == [(0, "Take 2003"), (1, "Take 2002"), (2, "Take 2001")]


def test_load_catalog_decodes_latin_1(spark, write, output):
    source = write("catalog.dat", "40::Café (1993)::Action".encode("latin-1"))
    loaded = ingest.load_catalog(
        spark, source, output, LineFormat(encoding="ISO-8859-1")
    )
    assert collect_sorted_tuples(loaded) == [(40, "Café (1993)", "Action")]


def test_merge_ratings_handles_crash_and_replay(spark, write, output):
    existing_rows = [(1, 1, 5.0, 10), (1, 2, 5.0, 10), (1, 3, 2.0, 10)]
    table = ingest.latest_ratings_table(
        spark, output, make_df(spark, SCHEMAS["ratings"], existing_rows)
    )
    first_source = write("first.dat", "1::1::1::10\n1::2::1::9\n2::1::4::5\nbroken\n")
    second_source = write("second.dat", "2::1::3::5\n1::3::0.5::11\nalso broken\n")

    with crash_before("latest_ratings/versions"):
        ingest.merge_ratings(spark, first_source, output)
    assert collect_sorted_tuples(table.read().drop("origin")) == existing_rows

    for source in (first_source, second_source, first_source):
        ingest.merge_ratings(spark, source, output)
    expected = [
        (1, 1, 1.0, 10, "file"),
        (1, 2, 5.0, 10, "stored"),
        (1, 3, 0.5, 11, "file"),
        (2, 1, 4.0, 5, "file"),
    ]
    assert collect_sorted_tuples(table.read()) == expected
    for source, line in ((first_source, "broken"), (second_source, "also broken")):
        assert collect_sorted_tuples(
            ingest.quarantine_table(spark, source, output).read().select("line")
        ) == [(line,)]


def test_quarantine_retains_distinct_deliveries_from_same_path(spark, write, output):
    for content in (
        "1::1::1::10\nbroken\n",
        "2::1::1::10\nalso broken\n",
        "1::1::1::10\nbroken\n",
    ):
        source = write("today.dat", content)
        ingest.merge_ratings(spark, source, output)
    assert collect_sorted_tuples(
        ingest.quarantine_table(spark, source, output).read().select("line")
    ) == [("also broken",), ("broken",)]


@pytest.mark.parametrize(
    ("source", "hidden"),
    [("", ["_b.dat", ".c.dat"]), ("*.dat", ["_b.dat"]), ("_b.dat", ["_b.dat"])],
)
def test_hidden_files_skipped_by_spark_are_reported(
    spark, tmp_path, output, source, hidden
):
    input_dir = tmp_path / "inbox"
    (input_dir / "more").mkdir(parents=True)
    for name in ("a.dat", "_b.dat", "more/.c.dat", "_SUCCESS"):
        (input_dir / name).write_text("1::2::3::4\n")
    (input_dir / "_empty.dat").touch()
    with pytest.raises(text.MalformedLineError, match=r"_b\.dat"):
        ingest.load_ratings(
            spark, str(input_dir / source), output, LineFormat(strict=True)
        )
    ingest.load_ratings(spark, str(input_dir / source), output)
    quarantined = collect_sorted_tuples(
        ingest.quarantine_table(spark, str(input_dir / source), output)
        .read()
        .select("file_name", "reason")
    )
    assert [path.rpartition("/")[2] for path, _ in quarantined] == hidden
    assert {reason for _, reason in quarantined} == {"hidden_file"}


def test_first_merge_bootstraps_from_loaded_ratings(spark, write, output):
    ingest.load_ratings(
        spark, write("old.dat", "1::1::2::10\n1::1::3::11\n1::2::3::11\n"), output
    )
    merged = ingest.merge_ratings(spark, write("new.dat", "1::2::5::12\n"), output)
    assert collect_sorted_tuples(merged) == [
        (1, 1, 3.0, 11, "stored"),
        (1, 2, 5.0, 12, "file"),
    ]


def test_merge_catalog_is_idempotent(spark, write, output):
    existing_catalog = make_df(
        spark,
        "item_id LONG, title STRING, genres STRING",
        [(1, "A", None), (2, "B", "War"), (3, "C", "War")],
    )
    ingest.catalog_table(spark, output, existing_catalog)
    source = write("catalog.dat", "1::A::War\n2::B::War\n4::D::War\n")
    first_run, second_run = (
        collect_sorted_tuples(ingest.merge_catalog(spark, source, output))
        for _ in range(2)
    )
    assert [row[3] for row in first_run] == [
        "updated",
        "unchanged",
        "absent",
        "inserted",
    ]
    assert [row[3] for row in second_run] == [
        "unchanged",
        "unchanged",
        "absent",
        "unchanged",
    ]
    assert [row[:3] for row in first_run] == [row[:3] for row in second_run]
