"""Reading raw deliveries. The file contents, faulty ones included, are made up for the tests."""

import csv
import gzip
import io
import itertools
import math
import random
from collections import Counter

import pandas as pd
import pytest

from lodgelex.operators.deliveries import (
    accepted_records,
    validate_deliveries,
    infer_column_types,
)
from lodgelex.queries import raw_files
from lodgelex.sources import raw_csv
from lodgelex.sources.raw_csv import RawFiles, read_deliveries
from lodgelex.sources.record_archive import export_archive, parse_archive
from tests.helpers import row_multiset, plan_of
from tests.odd_rows import REVIEW_CSV_HEADER

ARCHIVE_SCHEMA = "file_id bigint, record_no bigint, csv_text string"


def _write_csv_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def _session_with_split_size(spark, split_bytes):
    """Return a session with the given input split size and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    root = _write_csv_files(
        tmp_path / "raw [1]+",
        {
            "a.csv": "tags,lat\nx,1.5\n",
            "2025/a.csv": '"lat",channel,"tags"\n2.5,web,y\n',
            "b 100%+.csv": "lng\n3\n",
        },
    )
    records = read_deliveries(spark, root).typed()
    assert set(row_multiset(records, "file_id", "tags", "lat", "lng")) == {
        ("a.csv", "x", 1.5, None),
        ("2025/a.csv", "y", 2.5, None),
        ("b 100%+.csv", None, None, 3.0),
    }
    assert plan_of(records).count("FileScan csv") == 1


def test_inferred_types_and_values_match_pandas(spark, tmp_path):
    header = "a whole,b gappy,c.mixed,d text,e void\n"
    content = header + "1,2,3,4,NA\n-5,,6.5e1,good,\n+7,8,.5,None,nan\n"
    parsed = read_deliveries(spark, _write_csv_files(tmp_path, {"a.csv": content}))
    actual = (
        accepted_records(parsed.typed(infer_column_types(parsed)))
        .drop("file_id")
        .toPandas()
    )
    expected = pd.read_csv(tmp_path / "a.csv")
    assert dict(actual.dtypes) == dict(expected.dtypes)
    assert actual.to_json() == expected.to_json()


def test_schema_inference_preserves_data_outside_raw_schema(spark, odd_dir):
    inferred_df = raw_files.csv_scan(spark, odd_dir)
    raw_df = raw_files.read_raw_csv(spark, odd_dir)
    common_columns = ("bigint(file_id)", "positive_review", "tags", "lat")
    assert row_multiset(inferred_df, *common_columns) == row_multiset(
        raw_df, *common_columns
    )
    assert ("8,3",) in row_multiset(inferred_df, "reviewer_score")
    assert dict(inferred_df.dtypes)["extra"] == "bigint"


@pytest.mark.parametrize("tags", ["a, b", "a,\nb"])
def test_reads_spreadsheet_export(spark, tmp_path, tags):
    _write_csv_files(
        tmp_path, {"Export.csv": f'\ufeffTags,Reviewer_Score\r\n"{tags}",9.5\r\nc,7'}
    )
    records = read_deliveries(
        spark, str(tmp_path / "Export.csv"), fold_header_case=True
    ).typed()
    assert set(
        row_multiset(records, "file_id", "tags", "reviewer_score", "rejected")
    ) == {
        ("Export.csv", tags, 9.5, False),
        ("Export.csv", "c", 7.0, False),
    }


def test_counts_records_without_selecting_columns(spark, tmp_path):
    parsed = read_deliveries(
        spark, _write_csv_files(tmp_path, {"a.csv": "tags,lat\nx,1\ny\nz,2,\n"})
    )
    assert accepted_records(parsed.typed()).count() == 2


def test_column_order_can_differ_between_files(spark, tmp_path):
    values = {
        "tags": "t",
        "hotel_name": "h",
        "lat": "1.5",
        "total_number_of_reviews": "7",
    }
    contents = {
        f"{i}.csv": f"{','.join(order)}\n{','.join(values[name] for name in order)}\n"
        for i, order in enumerate(itertools.permutations(values))
    }
    records = read_deliveries(spark, _write_csv_files(tmp_path, contents)).typed()
    assert row_multiset(records, *values) == {("t", "h", 1.5, 7): 24}
    assert plan_of(records).count("FileScan csv") == 1


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'tags,lat\n"x\ny",1\n'))
    assert list(
        row_multiset(read_deliveries(spark, str(tmp_path)).typed(), "tags")
    ) == [("x\ny",)]


@pytest.mark.parametrize("last_tag", ['5" screen', '"two\nlines"'])
def test_large_file_is_split_with_or_without_quoted_newlines(spark, tmp_path, last_tag):
    numbers = "".join(f"{i}\n" for i in range(2, 3_000))
    multiline_csv = 'tags,lat\n"' + "line\n" * 5_000 + '",0\n'
    contents = {
        "large.csv": f"lat,tags\n{numbers}1,{last_tag}",
        "larger.csv": multiline_csv,
    }
    records = read_deliveries(
        _session_with_split_size(spark, 2_000), _write_csv_files(tmp_path, contents)
    ).typed()
    assert row_multiset(records, "lat") == Counter((float(i),) for i in range(3_000))
    assert len(row_multiset(records, "spark_partition_id()")) > 2


EDGE_CASE_FILES = {
    "lf.csv": "tags,hotel_name\na,1\n\nb,2\n",
    "crlf.csv": "tags,hotel_name\r\na,1\r\n\r\nb,2",
    "cr.csv": 'tags,hotel_name\ra,1\r"b\rc",2\r',
    "crlf first.csv": "tags,hotel_name\r\na,1\nb,2\nc,3\n",
    "lf first.csv": "tags,hotel_name\na,1\r\nb,2\r\n",
    "mixed and tangled.csv": 'tags,hotel_name\r\n"a\r\n\n""b""\n",1\n5" tv,"\n,"\r\nc,"\r"\n',
    "tangled header.csv": '\n"extra\nnote",tags,hotel_name\nx,a,1\n"\n",b,2\n',
    "blank lines.csv": "\r\n\ntags,hotel_name\n \ntags,hotel_name\n\x01,\x00\n#a,\\\n",
    "header again.csv": "\ntags,hotel_name\ntags,hotel_name\n#a,\\\n",
    "empty.csv": "",
}


def _parse_with_csv_module(contents):
    expected = Counter()
    for name, content in contents.items():
        header, *rows = [
            row for row in csv.reader(io.StringIO(content, newline="")) if row
        ] or [[]]
        for row in rows:
            values = dict(zip(header, row, strict=False))
            expected[
                name, values.get("tags") or None, values.get("hotel_name") or None
            ] += 1
    return expected


@pytest.mark.parametrize(
    "name", ["crlf first.csv", "lf first.csv", "tangled header.csv"]
)
def test_single_file_matches_csv_module(spark, tmp_path, name):
    contents = {name: EDGE_CASE_FILES[name]}
    records = accepted_records(
        read_deliveries(spark, _write_csv_files(tmp_path, contents)).typed()
    )
    assert row_multiset(
        records, "file_id", "tags", "hotel_name"
    ) == _parse_with_csv_module(contents)


@pytest.mark.parametrize(("block_bytes", "named_files"), [(1 << 20, 5_000), (23, 0)])
def test_parsing_is_independent_of_other_files_and_split_size(
    spark, tmp_path, monkeypatch, block_bytes, named_files
):
    monkeypatch.setattr(raw_csv, "MAX_NAMED_FILES", named_files)
    rng, buffer = random.Random(5), io.StringIO()
    fragments = ["a", ",", '"', "\n", "\r\n", "x\n" * 15]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in "ab"]
        for _ in range(30)
    ]
    csv.writer(buffer).writerows([["tags", "hotel_name"], *rows])
    contents = {**EDGE_CASE_FILES, "larger.csv": buffer.getvalue()}
    parsed = read_deliveries(
        _session_with_split_size(spark, block_bytes),
        _write_csv_files(tmp_path, contents),
    )
    records = accepted_records(parsed.typed())
    assert row_multiset(
        records, "file_id", "tags", "hotel_name"
    ) == _parse_with_csv_module(contents)


def test_fingerprint_depends_on_content_and_line_order_not_split_size(spark, tmp_path):
    def compute_fingerprint(content, session=spark):
        return RawFiles(
            session, _write_csv_files(tmp_path, {"a.csv": content})
        ).fingerprint

    baseline = compute_fingerprint('tags\n"a\nb"\n"c\nd"\n')
    assert (
        compute_fingerprint(
            'tags\n"a\nb"\n"c\nd"\n', _session_with_split_size(spark, 5)
        )
        == baseline
    )
    assert compute_fingerprint('tags\n"a\nd"\n"c\nb"\n') != baseline


def test_type_inference_does_not_introduce_nulls(spark, tmp_path):
    content = f"huge,infinite,wide\n{10**40},inf,{10**19}\n1,2,3\n"
    parsed = read_deliveries(spark, _write_csv_files(tmp_path, {"a.csv": content}))
    actual = accepted_records(parsed.typed(infer_column_types(parsed))).drop("file_id")
    assert set(row_multiset(actual)) == {(str(10**40), math.inf, 10**19), ("1", 2.0, 3)}


def test_count_overflowing_bigint_passes_integer_validation(spark):
    rows = [
        (1, 0, REVIEW_CSV_HEADER),
        (1, 1, f"9,good,bad,{10**19},1"),
        (1, 2, "9,good,bad,1,1.0"),
    ]
    parsed = parse_archive(spark.createDataFrame(rows, ARCHIVE_SCHEMA))
    assert validate_deliveries(parsed.headers, parsed.typed()).first().n_bad_counts == 1


@pytest.mark.parametrize("from_files", [True, False])
@pytest.mark.parametrize("line_breaks", [["\n", "\r\n", "\r"], []])
def test_random_records_match_csv_module(spark, tmp_path, from_files, line_breaks):
    rng = random.Random(2)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "#",
        "é",
        "\t",
        "NA",
        "\0",
        "x" * 900,
        *line_breaks,
    ]

    def make_random_field():
        value = "".join(rng.choices(fragments, k=rng.randrange(5)))
        needs_quotes = rng.random() < 0.2 or set(value) & set(',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    columns = ["tags", "hotel_name", "review_date", "hotel_address"]
    rows, expected = [], Counter()
    for file_id in range(3):
        header = rng.sample(columns, 2 + file_id)
        rows.append((file_id, 0, ",".join(header)))
        for record_no in range(1, 4_000):
            record = ",".join(
                make_random_field()
                for _ in range(len(header) + rng.choice([-1, 0, 0, 0, 1, 3]))
            )
            rows.append((file_id, record_no, record))
            if fields := next(csv.reader([record])):
                named_fields = zip(header, fields, strict=False)
                values = {
                    name: value
                    for name, value in named_fields
                    if value not in ("", "NA", "#NA")
                }
                expected[
                    file_id, len(fields) > len(header), *map(values.get, columns)
                ] += 1

    archive = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    if from_files:
        export_archive(archive, str(tmp_path / "raw"))
    parsed = (
        read_deliveries(spark, str(tmp_path / "raw"))
        if from_files
        else parse_archive(archive)
    )
    actual = row_multiset(parsed.typed(), "bigint(file_id)", "rejected", *columns)
    assert not actual - expected and not expected - actual


def test_large_delivery_is_exported_as_ordered_part_files(spark, tmp_path):
    rows = [
        (7, 0, "lat"),
        *((7, record_no, str(record_no)) for record_no in range(1, 11)),
    ]
    archive = spark.createDataFrame(rows[::-1], ARCHIVE_SCHEMA)
    export_archive(archive, str(tmp_path / "raw"), file_records=4)
    parts = [path.read_text() for path in sorted((tmp_path / "raw").rglob("part-*"))]
    assert parts == ["lat\n1\n2\n3\n4\n", "lat\n5\n6\n7\n8\n", "lat\n9\n10\n"]
    records = read_deliveries(spark, str(tmp_path / "raw")).typed()
    assert row_multiset(records, "file_id", "lat") == Counter(
        ("7", float(n)) for n in range(1, 11)
    )


def test_delivery_without_header_fails_validation(spark):
    parsed = parse_archive(spark.createDataFrame([(1, 1, "9,good")], ARCHIVE_SCHEMA))
    result = validate_deliveries(parsed.headers, parsed.typed()).first()
    assert (result.n_missing_columns, result.n_rejected, result.passed) == (5, 1, False)
