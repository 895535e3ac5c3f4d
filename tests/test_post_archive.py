"""Tests for post archive deduplication, reloads and recovery. Malformed records are synthetic."""

import re
from datetime import datetime

import pytest

from karmalens.cli import main
from karmalens.plans.archive import archive_posts, read_archive
from karmalens.sources.files import ProcessedFileLog
from karmalens.sources.merged_table import MergedTable
from tests.support import assert_rows, watched_plans, write_lines

# The file names are in ascending UTF-8 byte order, but sort differently once percent-encoded.
FILES = {
    "2020/z+[1].xml": ['<row Id="1" Title="z"/><row Id="2" Title="only"/>', "<posts>"],
    "z.xml": ['<row Id="01" Title="y"/>', '<row Id="x"/>', '<row Title="no id"/>'],
    "é 1.xml": ['<row Id="1" Title="b"/>', '<row Id="1" Title="a"/>'],
}
EXPECTED_ARCHIVE_ROWS = [(1, 4, "b"), (2, 1, "only")]


def write_files(dump_dir, file_names=FILES):
    for name in file_names:
        write_lines(dump_dir / name, FILES[name])
    return str(dump_dir)


def read_titles(spark, archive_dir):
    return read_archive(spark, archive_dir).select("post_id", "record_count", "title")


def test_casts_fields_and_decodes_xml_entities_once(spark, tmp_path):
    records = [
        '<row Id="1" PostTypeId="2" ParentId="3" OwnerUserId="-4" Score="05" CommentCount="6" '
        'CreationDate="2024-03-10T02:30:00.123" Title="" Body="&amp;lt;&lt;&#xA;&#xa;&quot;"/>',
        '<row Id="2" Score="1.5" CreationDate="2023-02-29T00:00:00.000"/>',
    ]
    main(
        [
            "archive-posts",
            write_lines(tmp_path / "posts.xml", records),
            f"{tmp_path}/out",
        ]
    )
    created_at = datetime(2024, 3, 10, 2, 30, 0, 123_000)
    expected = [
        (1, 1, 2, 3, -4, 5, 6, created_at, "", '&lt;<\n&#xa;"'),
        (2, 1, *[None] * 8),
    ]
    assert_rows(read_archive(spark, f"{tmp_path}/out"), expected)


def test_load_is_order_independent_and_idempotent(spark, tmp_path):
    archive_dir = f"{tmp_path}/out"
    reject_counts = [
        archive_posts(spark, write_files(tmp_path / "my dump", [name]), archive_dir)
        for name in reversed(FILES)
    ]
    assert reject_counts == [
        {},
        {"bad_number": 1, "missing_attribute": 1},
        {"not_a_row": 1},
    ]
    assert archive_posts(spark, f"{tmp_path}/my dump", archive_dir) == {}
    assert_rows(read_titles(spark, archive_dir), EXPECTED_ARCHIVE_ROWS)

    archive_posts(spark, write_files(tmp_path / "copy"), archive_dir)
    assert_rows(read_titles(spark, archive_dir), EXPECTED_ARCHIVE_ROWS)

    write_lines(
        tmp_path / "copy" / "é 1.xml", [*FILES["é 1.xml"], '<row Id="1" Title="c"/>']
    )
    archive_posts(spark, f"{tmp_path}/copy", archive_dir)
    assert_rows(read_titles(spark, archive_dir), [(1, 5, "c"), (2, 1, "only")])


def test_lists_new_files_once_and_shuffles_once_per_batch(
    spark, tmp_path, no_broadcasts
):
    # Use two files: a third batch would also rewrite the snapshot, adding an extra shuffle.
    file_names = list(FILES)[:2]
    plans = []
    archive_dir = f"{tmp_path}/out"
    with watched_plans(plans.append):
        archive_posts(
            spark,
            write_files(tmp_path / "dump", file_names),
            archive_dir,
            batch_bytes=1,
        )
    plan_text = "".join(plans)
    assert plan_text.count("FileScan binaryFile") == 1
    assert len(
        re.findall(r"Exchange hashpartitioning\([^)]*post_id", plan_text)
    ) == len(file_names)
    assert "Join" not in plan_text
    assert_rows(read_titles(spark, archive_dir), [(1, 2, "y"), (2, 1, "only")])


def test_counts_each_duplicate_once_across_new_and_modified_files(spark, tmp_path):
    dump_dir = tmp_path / "dump"
    archive_dir = f"{tmp_path}/out"
    post_1 = '<row Id="1" Title="a"/>'
    post_2 = '<row Id="2"/>'
    write_lines(dump_dir / "parts" / "part-00000", [post_1, post_1 + post_2])
    write_lines(dump_dir / "shrinks.xml", [post_2] * 3)
    write_lines(dump_dir / "unusable.xml", ["", '<row Id=""/>'])
    write_lines(dump_dir / "void.xml", [])
    archive_posts(spark, str(dump_dir), archive_dir, batch_bytes=1)
    assert_rows(read_titles(spark, archive_dir), [(1, 2, "a"), (2, 4, None)])

    write_lines(dump_dir / "parts" / "part-00001", [post_1])
    write_lines(dump_dir / "shrinks.xml", [post_2])
    write_lines(dump_dir / "unusable.xml", ['<row Id="3"/>'])
    write_lines(dump_dir / "new.xml", [post_1, post_1])
    archive_posts(spark, str(dump_dir), archive_dir)
    assert_rows(
        read_titles(spark, archive_dir), [(1, 5, "a"), (2, 4, None), (3, 1, None)]
    )


@pytest.mark.parametrize("step", [(MergedTable, "merge"), (ProcessedFileLog, "record")])
def test_failed_load_resumes_without_double_counting(
    spark, tmp_path, monkeypatch, step
):
    dump_dir = write_files(tmp_path / "dump")
    archive_dir = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(*step, lambda *_: 1 / 0)
        archive_posts(spark, dump_dir, archive_dir, batch_bytes=1)
    archive_posts(spark, dump_dir, archive_dir)
    assert_rows(read_titles(spark, archive_dir), EXPECTED_ARCHIVE_ROWS)
