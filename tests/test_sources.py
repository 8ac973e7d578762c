import csv
import gzip
import io
import random
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tendertrace.config import ConfigError, TextFormat
from tendertrace.functions.missing import MISSING_MARKERS
from tendertrace.sources import versioned
from tendertrace.sources.catalog import Catalog
from tendertrace.sources.delimited import (
    read_delimited,
    read_first_rows,
    write_delimited,
)
from tendertrace.sources.logs import read_id_list, read_log
from tendertrace.sources.records import MalformedTextError
from tendertrace.sources.versioned import VersionedTable, hash_cluster
from tests.comparing import collect_sorted_rows, rows_read

EDGE_CASE_TEXT = st.none() | st.text('a0 ;,"\\\n\r\t#è😀', max_size=6)
TIMESTAMPS = st.datetimes(datetime(1678, 1, 1), datetime(2261, 12, 31))


@pytest.fixture(scope="module")
def tiny_blocks(spark):
    """Create a session with file splits so small that records, and even single lines, cross split boundaries."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    return session


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.tuples(
            EDGE_CASE_TEXT, TIMESTAMPS, st.floats(allow_nan=False), EDGE_CASE_TEXT
        ),
        min_size=40,
        max_size=60,
    )
)
def test_csv_round_trip_preserves_values(tiny_blocks, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("text") / "table.csv")
    rows = [*rows, ('many "lines"\n\n' * 40, datetime(2020, 1, 1), 0.5, "x" * 400)]
    df = tiny_blocks.createDataFrame(
        rows, "`a.1` string, t timestamp_ntz, x double, b string"
    )
    write_delimited(df.coalesce(2), path)
    text_format = TextFormat(column_types={"t": "timestamp_ntz", "x": "double"})
    expected = [
        tuple(None if value in MISSING_MARKERS else value for value in row)
        for row in rows
    ]
    assert Counter(
        map(tuple, read_delimited(tiny_blocks, path, text_format).collect())
    ) == Counter(expected)


@pytest.fixture(params=[7, 150, 2**27], ids="{} byte blocks".format)
def read_text(spark, tmp_path, request):
    """Return a helper that writes and reads CSV parts, with splits of less than a line, a few lines or a whole file."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    session.conf.set("spark.sql.files.maxPartitionNum", 4)

    def write_and_read(*parts: str) -> list[tuple]:
        for index, text in enumerate(parts):
            (tmp_path / f"part [{index}].csv").write_bytes(text.encode())
        return collect_sorted_rows(read_delimited(session, str(tmp_path), TextFormat()))

    return write_and_read


@pytest.mark.parametrize(
    "parts, rows",
    [
        (
            ['a;b\nB"2;TUBO 12" ACCIAIO\n3;"x"y"\n4; "z"'],
            [("3", 'xy"'), ("4", ' "z"'), ('B"2', 'TUBO 12" ACCIAIO')],
        ),
        (["a;b\r1;2\r3;4\r"], [("1", "2"), ("3", "4")]),
        (
            ["\n\na;b;c\n1\n\n2;x\n \n;;\n", "", "a;b;c"],
            [
                (" ", None, None),
                ("1", None, None),
                ("2", "x", None),
                (None, None, None),
            ],
        ),
        (["a;b\na;b\n1;2\na;b\n"], [("1", "2"), ("a", "b"), ("a", "b")]),
        (
            [
                '\ufeffa;b\r\n1;"x\r\n\r\ny\nz"\r\n\r\n',
                '"a";b\r2;"x\r""y""\n"\r',
                'a;b\n3";"x\r\n"\n',
            ],
            [("1", "x\r\n\r\ny\nz"), ("2", 'x\r"y"\n'), ('3"', "x\r\n")],
        ),
        (['"a\n1";b\n1;2\n'], [("1", "2")]),
    ],
    ids=[
        "stray quotes",
        "CR",
        "short and blank",
        "rows like the header",
        "mixed line ends",
        "header of two lines",
    ],
)
def test_irregular_csv_parses_identically_at_every_split_size(read_text, parts, rows):
    assert read_text(*parts) == rows


def test_random_quoting_matches_stdlib_csv_parser(read_text):
    # Synthetic input with deliberately irregular quotes, delimiters and newlines.
    rng = random.Random(1)
    body = "".join(
        rng.choices(['"', ";", "\n", "x", '";"', '\n"'], [4, 2, 3, 3, 1, 1], k=900)
    )
    *rows, last_row = csv.reader(io.StringIO(f"{body}\nend"), delimiter=";")
    suffix = "\nend" if last_row == ["end"] else '\nend"'
    width = max(map(len, [*rows, last_row]))
    expected = [
        tuple(value or None for value in row + [""] * (width - len(row)))
        for row in [*rows, last_row]
        if row
    ]
    assert read_text(
        ";".join(f"c{n}" for n in range(width)) + "\n" + body + suffix
    ) == sorted(expected, key=repr)


def test_unclosed_quote_error_includes_file_name(read_text):
    with pytest.raises(MalformedTextError, match="1.*csv: a quote is never closed"):
        read_text('a;b\n1;"x\ny"\n', 'a;b\n1;"x\n' + "2;y\n" * 50)


def test_rejects_part_files_with_mismatched_headers(read_text):
    with pytest.raises(MalformedTextError, match="header differs"):
        read_text("a;b\n1;2\n", "b;a\n3;4\n")


def test_csv_without_multiline_fields_is_not_shuffled_or_copied(
    spark, tmp_path, capsys
):
    (tmp_path / "ids.csv").write_text('cig_ted\nA1\nB"2\n' + "C3\n" * 100_000)
    ids_df = read_id_list(spark, str(tmp_path / "ids.csv"))
    ids_df.explain()
    assert "Exchange" not in capsys.readouterr().out and ids_df.inputFiles()[
        0
    ].endswith("ids.csv")
    assert ids_df.count() == 100_002


def test_catalog_discovers_tables_and_casts_columns_by_name(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for ignored_file in ("._AWARDS.csv", "notes.txt", "old/awards.csv"):
        (tmp_path / ignored_file).write_text("cig\nnot a table\n")
    (tmp_path / "AWARDS.csv").write_bytes(
        '\ufeffcig;id_aggiudicazione;a.b\r\n007;5;"x ""q"";y"\r\n'.encode()
    )
    (tmp_path / "ends.csv.gz").write_bytes(
        gzip.compress(b"id_aggiudicazione;cig\n06;NA\n06;\n6.0;\n")
    )
    catalog = Catalog(spark, str(tmp_path))
    assert catalog.names == ["AWARDS", "ends"]
    assert catalog.raw("awards").first().asDict() == {
        "cig": "007",
        "id_aggiudicazione": 5,
        "a.b": 'x "q";y',
    }
    assert collect_sorted_rows(catalog.load("ends")) == [(6, None)]
    assert catalog.load("awards", exclude=["a.b", "absent"]).columns == [
        "cig",
        "id_aggiudicazione",
    ]
    with pytest.raises(FileNotFoundError):
        catalog.raw("variants")


@pytest.mark.parametrize(
    "column, text",
    [("id_aggiudicazione", "1.5"), ("importo_sal", "1,5"), ("importo_sal", "3d")],
)
def test_cast_error_includes_file_and_column_names(spark, tmp_path, column, text):
    (tmp_path / "awards.csv").write_text(f"cig;{column}\nA;1\nB;{text}\n")
    with pytest.raises(
        Exception, match=f"awards.csv: column {column} holds text that is not"
    ):
        Catalog(spark, str(tmp_path)).load("awards").collect()


def test_row_with_extra_fields_fails_instead_of_being_truncated(spark, tmp_path):
    (tmp_path / "awards.csv").write_text("cig;note\nA;x;y\n")
    with pytest.raises(Exception, match="awards.csv"):
        Catalog(spark, str(tmp_path)).load("awards").collect()


def test_row_limit_applies_across_part_files_before_deduplication(spark, tmp_path):
    for index, body in enumerate(["1\n1\n", "", "2\n3\n4\n", "5\n"]):
        (tmp_path / f"part-{index}.csv").write_text(f"n\n{body}")
    assert collect_sorted_rows(
        read_first_rows(spark, str(tmp_path), TextFormat(), 4)
    ) == [("1",), ("2",), ("3",)]
    assert read_first_rows(spark, str(tmp_path), TextFormat(), 100).count() == 5


def test_id_lists_are_comma_separated_and_preserve_leading_zeros_and_duplicates(
    spark, tmp_path
):
    (tmp_path / "ids.csv").write_text("page,cig_ted\n1,007\n2,007\n3,N/A\n4,a;b\n")
    assert collect_sorted_rows(read_id_list(spark, str(tmp_path / "ids.csv"))) == [
        ("007",),
        ("007",),
        ("a;b",),
    ]


def test_rejects_csv_log_with_missing_columns(spark, tmp_path):
    (tmp_path / "log.csv").write_text("case_id;event_name\nA;AWARDS\n")
    with pytest.raises(ConfigError, match="event_timestamp"):
        read_log(spark, str(tmp_path / "log.csv"))


@pytest.mark.parametrize("read", [Catalog.raw, Catalog.log, Catalog.listed_ids])
def test_rejects_partially_written_table(spark, tmp_path, read):
    (tmp_path / "table.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="not written to its end"):
        read(Catalog(spark, str(tmp_path)), "table")


def test_write_overwrites_only_previous_output(spark, tmp_path):
    for n_rows in (3, 2):
        write_delimited(spark.range(n_rows), str(tmp_path / "out"))
    assert read_delimited(spark, str(tmp_path / "out"), TextFormat()).count() == 2
    (tmp_path / "thesis.txt").write_text("keep")
    for existing_path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError):
            write_delimited(spark.range(1), str(existing_path))
    assert (tmp_path / "thesis.txt").read_text() == "keep"


class TestVersionedTable:
    SCHEMA = "key string, value int"

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: spark.createDataFrame(
            list(values), self.SCHEMA
        ).coalesce(1)

    @pytest.fixture
    def table(self, spark, tmp_path, rows):
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA, key=["key"])
        assert (table.version, collect_sorted_rows(table.read())) == (-1, [])
        table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)), 0)
        return table

    def test_change_upserts_and_deletes_all_rows_for_a_key(self, table, rows):
        table.change(rows(("a", 5), ("d", 6)), 1, cleared=rows(("a", 0), ("b", 0)))
        assert collect_sorted_rows(table.read()) == [("a", 5), ("c", 4), ("d", 6)]
        assert table.read(0).count() == 4

    def test_rewriting_committed_version_is_noop(self, table, rows):
        for value in (5, 6):
            table.change(rows(("a", value)), 1)
        assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 3), ("c", 4)]

    def test_uncommitted_version_is_ignored_and_can_be_retried(
        self, table, rows, tmp_path
    ):
        no_success_marker_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
        }
        uncommitted_df = rows(("a", 9)).selectExpr(
            "*", "true AS _live", "1L AS _version"
        )
        uncommitted_df.write.options(**no_success_marker_options).parquet(
            str(tmp_path / f"{1:012d}-changes")
        )
        assert (table.version, table.read().count()) == (0, 4)
        table.change(rows(("a", 5)), 1)
        assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 3), ("c", 4)]

    def test_many_changes_are_compacted(self, table, rows, monkeypatch):
        monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
        for version in (1, 2, 3):
            table.change(rows(("a", version)), version)
        assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 3), ("c", 4)]
        assert collect_sorted_rows(table.written_after(1)) == [("a", 2), ("a", 3)]
        assert len(table.superseded_folders()) == 3
        assert not any(
            folder in path
            for folder in table.superseded_folders()
            for path in table.read(2).inputFiles()
        )

    def test_small_changes_are_merged_without_snapshot_rewrite_or_full_scan(
        self, spark, tmp_path, rows, monkeypatch
    ):
        monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
        table = VersionedTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], hash_cluster("key")
        )
        table.replace(spark.range(500_000).selectExpr("id AS key", "0 AS value"), 0)
        table.change(rows(("1", 1)), 1, cleared=rows(("2", 0)))
        for version in (2, 3):
            table.change(rows(("3", version)), version)
        assert [path.name for path in tmp_path.glob("*-full")] == [f"{0:012d}-full"]
        assert table.read().count() == 499_999
        with rows_read(spark) as rows_scanned:
            candidates = table.read(near=rows(("1", 0), ("2", 0), ("3", 0))).collect()
        assert sorted(tuple(row) for row in candidates if len(row.key) == 1) == [
            ("1", 1),
            ("3", 3),
        ]
        # Expect at most one Parquet page of the snapshot per key, plus the three stored change rows.
        assert 0 < max(rows_scanned) <= 3 * 20_000 + 3


def read_streamed_publications(
    spark, folder, content: str, *columns: str
) -> list[tuple]:
    """Write ``content`` to a publications CSV, read it as a stream, and return the selected columns."""
    (folder / "publications.csv").write_bytes(content.encode())
    writer = (
        Catalog(spark, folder)
        .stream("publications")
        .select(*columns)
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        str(folder / "read"), "parquet", checkpointLocation=str(folder / "state")
    ).awaitTermination()
    return collect_sorted_rows(spark.read.parquet(str(folder / "read")))


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_stream_pads_short_rows_like_batch_read(spark, tmp_path, line_end):
    lines = [
        "cig;data_guce;data_guri",
        "1",
        "2;a",
        '"3;;;;";"b""c"',
        '4;12" pipe',
        "5;a;b",
        '6;"last"',
    ]
    rows = read_streamed_publications(spark, tmp_path, line_end.join(lines), "*")
    assert rows == collect_sorted_rows(Catalog(spark, tmp_path).raw("publications"))
    assert len(rows) == 6 and rows[:3] == [
        ("1", None, None),
        ("2", "a", None),
        ("3;;;;", 'b"c', None),
    ]


@pytest.mark.parametrize(
    "content, complaint",
    [
        # Synthetic, deliberately malformed files.
        (
            "cig;data_guce;data_guri\n1;a;b;c\n",
            "publications.csv: a row has more fields",
        ),
        (
            'cig;data_guce;data_guri\n1;"a\n2;a;b\n',
            "publications.csv: a quote is never closed",
        ),
        (
            'cig;data_guce;data_guri\n1;"a\n' + "2;a;b\n" * 400_000,
            "publications.csv: a quote is never closed",
        ),
        ("cig;data_guri;data_guce\n1;a;b\n", "publications.csv"),
    ],
    ids=["long row", "open quote", "open quote in a large file", "other header"],
)
def test_stream_rejects_malformed_csv(spark, tmp_path, content, complaint):
    with pytest.raises(StreamingQueryException, match=complaint):
        read_streamed_publications(spark, tmp_path, content, "cig")
