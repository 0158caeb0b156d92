"""Tests for WARC archives and fixity audits. Files are corrupted deliberately, and only on copies."""

import gzip
import random
import shutil
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support import assert_same_rows, table
from wattmill.errors import InputError
from wattmill.llm.fixity import MerkleForest
from wattmill.llm.warc import read_records, write_archives

NOW = datetime(2025, 1, 1)
PAGES = [
    *(
        (f"http://example.org/{size}", random_text(random.Random(size), size))
        for size in [*range(150), 50_000]
    ),
    *(("http://example.org/odd", text) for text in EDGE_CASE_TEXTS),
    *[(None, "quoting\r\n\r\nWARC/1.1\r\n")] * 2,
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "with 100% space"
    pages_df = (
        table(spark, "url string, html string", PAGES)
        .withColumn("file", lit(1))
        .repartition(2)
    )
    files = write_archives(pages_df, str(archive_dir), NOW, file_bytes=30_000).collect()
    assert len(files) > 2 and sum(file.records for file in files) == len(PAGES)
    return archive_dir


@pytest.fixture(scope="module")
def records(spark, archive):
    return sorted(read_records(spark, str(archive)).collect())


def test_pages_round_trip(records):
    pages = [
        (record.target_uri, record.block.partition(b"\r\n\r\n")[2].decode())
        for record in records
    ]
    assert_same_rows(pages, [(url or "", text or "") for url, text in PAGES])


def test_corrupt_gzip_and_plain_files_read_consistently_across_split_sizes(
    spark, archive, records, tmp_path
):
    compressed = (archive / records[0].file).read_bytes()
    num_records = sum(row.file == records[0].file for row in records)
    for name, content in {
        "a.warc.gz": compressed,
        "b.warc": gzip.decompress(compressed),
    }.items():
        (tmp_path / name).write_bytes(
            b"junk" + content[:3000] + bytes(1500) + content[4500:-9]
        )
    (tmp_path / "empty.warc").touch()
    unsplit_rows = sorted(read_records(spark, str(tmp_path)).collect())
    assert (
        sorted(read_records(spark, str(tmp_path), split_bytes=4099).collect())
        == unsplit_rows
    )
    for name in ("a.warc.gz", "b.warc"):
        rows = [row for row in unsplit_rows if row.file == name]
        end_offsets = [row.offset + row.length for row in rows]
        assert [0, *end_offsets] == [
            *(row.offset for row in rows),
            (tmp_path / name).stat().st_size,
        ]
        assert num_records - 8 <= sum(row.intact for row in rows) <= num_records - 3


def test_audit_locates_corrupt_and_missing_records(spark, archive, records, tmp_path):
    mirror = shutil.copytree(archive, tmp_path / "mirror")
    *_, truncated = first_file_rows = [
        row for row in records if row.file == records[0].file
    ]
    missing_rows = [row for row in records if row.file == records[-1].file]
    content = bytearray((mirror / truncated.file).read_bytes()[: truncated.offset])
    content[first_file_rows[2].offset] ^= 1
    content[first_file_rows[7].offset + 200] ^= 1
    (mirror / truncated.file).write_bytes(content)
    (mirror / missing_rows[0].file).write_bytes(b"")

    replicas = {
        "mirror": read_records(spark, str(mirror)),
        "primary": read_records(spark, str(archive)),
    }
    report_df = MerkleForest.build(replicas, range_bytes=1024, fanouts=(4,)).audit()
    problems = [
        (first_file_rows[2], "corrupt"),
        (first_file_rows[7], "corrupt"),
        *((row, "missing") for row in [truncated, *missing_rows]),
    ]
    expected = [
        (r.file, "mirror", problem, r.offset, r.length, r.target_uri, "primary")
        for r, problem in problems
    ]
    assert_same_rows(
        report_df.filter("problem IS NOT NULL").drop("root", "records"), expected
    )
    assert (
        report_df.filter("problem IS NULL").count()
        == 2 * len({row.file for row in records}) - 2
    )


def test_descends_only_mismatched_branch_and_resolves_by_majority_vote(spark):
    columns = [
        "'f' AS file",
        "id * 10 AS offset",
        "10 AS length",
        "true AS intact",
        "string(NULL) AS target_uri",
    ]
    intact_df = spark.range(4096).selectExpr(
        *columns, "binary(string(id)) AS sha256", "0 AS node"
    )
    altered_df = intact_df.withColumn(
        "sha256", expr("if(offset = 12340, X'00', sha256)")
    )
    duplicated_df = intact_df.union(intact_df.limit(9)).union(
        intact_df.withColumn("file", lit(None))
    )
    forest = MerkleForest.build(
        {"a": altered_df, "b": intact_df, "c": duplicated_df},
        range_bytes=80,
        fanouts=(8, 8),
    )
    assert [[row.node for row in level.collect()] for level in forest.descend()] == [
        [0],
        [2],
        [19],
        [154],
        [12340],
    ]
    assert_same_rows(forest.damage(), [("f", "a", "altered", 12340, 10, None, "b")])
    roots = {row.replica: row.root for row in forest.roots.collect()}
    assert roots["a"] != roots["b"] == roots["c"]


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, archive, tmp_path):
    empty_df = table(spark, "url string, html string", [])
    output_dir = str(tmp_path / "new")
    assert write_archives(empty_df, output_dir, NOW).count() == 0
    assert (
        MerkleForest.build(dict.fromkeys("ab", read_records(spark, output_dir)))
        .audit()
        .count()
        == 0
    )
    with pytest.raises(InputError):
        write_archives(empty_df, str(archive), NOW)
