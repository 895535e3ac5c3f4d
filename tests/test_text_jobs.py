"""Tests for the text-file jobs, using a seven-user site with hand-computed expected results."""

import re
from pathlib import Path

import pytest

from karmalens.cli import main
from karmalens.clustering.model import Model, load_model
from karmalens.clustering.reports import build_iteration_trace
from karmalens.clustering.score_kmeans import fit_scores
from karmalens.operators.post_records import POST_METADATA_COLUMNS
from karmalens.operators.profiles import select_features
from karmalens.plans import chain, counts, ingest
from karmalens.plans.profiles import assemble_profiles
from karmalens.plans.stages import StageStore, files_fingerprints
from karmalens.plans.threads import build_threads
from karmalens.session import overridden
from tests.support import (
    assert_rows,
    get_file_bytes_read,
    read_sorted_lines,
    collect_row_counts,
    watched_plans,
    write_lines,
)

# user ID -> (reputation, up votes, down votes, post count, badge names)
USERS = {
    -1: (1, 50, 90, 1, ["Teacher"]),
    1: (101, 10, 2, 3, ["Student", "Nice Question", "Teacher"]),
    2: (7, 0, 5, 2, ["Scholar", "teacher"]),
    3: (5000, 300, 20, 4, ["Student", "Good Question", "Famous Question", "Guru"]),
    4: (900, 400, 0, 1, ["Socratic", "Stellar Question"]),
    5: (15, 1, 0, 1, ["Tumbleweed", "Autobiographer"]),
    6: (20, 2, 1, 0, ["Teacher"]),
}
DUPLICATE_AWARDS = [(3, "Great Answer")] * 2
EXPECTED_LABELS = [
    (-1, -39, "Bad"),
    (1, 41, "Bad"),
    (2, -2, "Bad"),
    (3, 1532, "Good"),
    (4, 1301, "Good"),
]
ALL_STAGES = {"tier_counts", "post_counts", "profiles", "labels"}


def write_dump(base_dir, name, records):
    write_lines(
        base_dir / name / "part.xml", ["<?xml?>", f"<{name}>", *records, f"</{name}>"]
    )
    return str(base_dir / name)


@pytest.fixture
def paths(tmp_path):
    users = [
        f'<row Id="{user_id}" Reputation="{reputation}" UpVotes="{up_votes}" DownVotes="{down_votes}" />'
        for user_id, (reputation, up_votes, down_votes, _, _) in USERS.items()
    ]
    owner_ids = [
        99,
        *(user_id for user_id, stats in USERS.items() for _ in range(stats[3])),
    ]
    posts = [
        '<row Id="1" />',
        *(f'<row OwnerUserId="{owner_id}" />' for owner_id in owner_ids),
    ]
    awards = [
        (user_id, name) for user_id, stats in USERS.items() for name in stats[4]
    ] + DUPLICATE_AWARDS
    badges = [f'<row UserId="{user_id}" Name="{name}" />' for user_id, name in awards]
    dumps = {"users": users, "posts": posts, "badges": badges}
    return chain.DumpPaths(
        *(write_dump(tmp_path, name, lines) for name, lines in dumps.items())
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_text_jobs_run_end_to_end(spark, paths, out, caplog):
    main(["tier-counts", paths.badges, out])
    main(["post-counts", paths.posts, out])
    main(["profiles", paths.users, f"{out}/tier_counts", f"{out}/post_counts", out])
    main(["cluster", f"{out}/profiles", out])

    user_fields = 'Reputation="101" UpVotes="10" DownVotes="2"'
    tier_fields = 'Questions={Bronze="2" Silver="0" Gold="0"} Answers={Bronze="1" Silver="0" Gold="0"}'
    expected = {
        "tier_counts": (6, f'(UserId="1",{tier_fields})'),
        "post_counts": (7, '(UserId="1",PostCount="3")'),
        "user_badges": (6, f'(UserId="1",({user_fields},{tier_fields}))'),
        "user_badges_posts": (
            5,
            f'(UserId="1",(({user_fields} {tier_fields},PostCount="3"))',
        ),
        "profiles": (
            5,
            f'(UserId="1",{user_fields} {tier_fields} PostCount="3" PostRatio="33")',
        ),
    }
    for stage, (line_count, expected_line) in expected.items():
        lines = read_sorted_lines(f"{out}/{stage}")
        assert (len(lines), lines[1]) == (line_count, expected_line)
    assert (
        "2 users around vote_ratio=340 post_ratio=1075 question_ratio=1 answer_ratio=0; example: "
        "UserId=3, Reputation=5000 PostCount=4 PostRatio=1250 UpVotes=300 DownVotes=20 "
        "Questions={Bronze=1 Silver=1 Gold=1} Answers={Bronze=0 Silver=1 Gold=2}"
    ) in caplog.text
    assert "3 users around vote_ratio=-12 post_ratio=12" in caplog.text


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_duplicate_count_lines_do_not_duplicate_profiles(
    spark, paths, out, caplog, broadcast_bytes
):
    tier_template = '(UserId="%d",Questions={Bronze=%d Silver=%d Gold=0} Answers={Bronze=0 Silver=0 Gold=0})'
    tier_rows = [(1, 2, 0), (1, 0, 3), (1, 1, 2), *[(2, 1, 0)] * 3, (3, 2**63 - 1, 1)]
    post_rows = [(1, 3), *[(2, 2)] * 4, (3, 10), (3, 9)]
    tier_file = write_lines(
        Path(out, "old_tiers.txt"), [tier_template % row for row in tier_rows]
    )
    post_lines = [
        f'(UserId="{user_id}",PostCount="{post_count}")'
        for user_id, post_count in post_rows
    ]
    post_file = write_lines(Path(out, "old_posts.txt"), post_lines)

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        profiles_df = assemble_profiles(
            spark, paths.users, tier_file, post_file, out
        ).output

    assert_rows(
        profiles_df.select("user_id", "q_bronze", "q_silver", "post_count"),
        [(1, 1, 2, 3), (2, 1, 0, 2), (3, 2**63 - 1, 1, 10)],
    )
    assert "2 users have count lines that differ" in caplog.text


def test_swap_kinds_counts_question_badges_as_answer_badges(spark, paths, out):
    tier_counts_df = counts.count_tiers(
        spark, paths.badges, None, out, swap_kinds=True
    ).output
    assert_rows(
        tier_counts_df.filter("user_id = 4").drop("line_text"), [(4, 0, 0, 0, 0, 0, 2)]
    )


def test_post_count_rerun_is_idempotent(spark, paths, out):
    first_run = counts.count_posts(spark, paths.posts, out)
    lines = read_sorted_lines(first_run.path)
    second_run = counts.count_posts(spark, paths.posts, out)

    assert read_sorted_lines(second_run.path) == lines == sorted(second_run.report[:-1])
    assert second_run.report == first_run.report
    assert second_run.report[-1] == "1 ownerless posts, 3 unusable lines"
    quarantined = spark.read.parquet(f"{out}/quarantine/posts").collect()
    assert len(quarantined) == 4
    assert all(row.file_name.endswith("posts/part.xml") for row in quarantined)
    assert ('<row Id="1" />', "missing_attribute") in [row[1:] for row in quarantined]


def test_rerun_picks_up_changed_input(spark, paths, out):
    counts.count_posts(spark, paths.posts, out)
    write_lines(Path(paths.posts, "part.xml"), ['<row OwnerUserId="8" />'])
    result = counts.count_posts(spark, paths.posts, out)
    assert read_sorted_lines(result.path) == ['(UserId="8",PostCount="1")']
    assert result.rejects == {"posts": {}}


def test_empty_dump_produces_empty_output(spark, tmp_path, out):
    (tmp_path / "empty").mkdir()
    result = ingest.ingest_dump(spark, "users", str(tmp_path / "empty"), out)
    assert result.output.count() == 0
    assert result.rejects == {"users": {}}


def test_catalog_ingest_reports_overridden_and_invalid_entries(spark, tmp_path, out):
    entries = [(1, 0, 3), (2, 1, 1), (2, 0, 2), (2, 0, 2), (3, 0, "gold")]
    lines = [
        '<row Id="{}" Name="A" Type="{}" Colour="{}">'.format(*entry)
        for entry in entries
    ]
    result = ingest.ingest_catalog(
        spark, write_lines(tmp_path / "catalog.xml", lines), out
    )
    assert_rows(result.output, [(2, "A", 0, 2)])
    assert result.rejects == {"catalog": {"bad_number": 1}}
    assert result.report == ["3 catalog entries are overridden by later ones"]


def test_pipeline_labels_users_and_saves_model(spark, paths, out):
    main(["label-dumps", paths.users, paths.posts, paths.badges, out])

    store = StageStore(spark, out)
    assert_rows(
        store.read("labels").select("user_id", "score", "label"), EXPECTED_LABELS
    )
    assert set(load_model(spark, f"{out}/model").centroids) == {
        (-12, 12, 0, 0),
        (340, 1075, 1, 0),
    }
    cluster_sizes_df = spark.read.parquet(f"{out}/clusters").select(
        "label", "user_count"
    )
    assert_rows(cluster_sizes_df, [("Good", 2), ("Bad", 3)])

    initial_model = Model(((-5, 3, 0, 0), (8, 33, 0, 0)))
    assert_rows(
        build_iteration_trace(
            spark,
            fit_scores(select_features(store.read("profiles")), start=initial_model),
        ),
        [
            (1, 1, -22, 2, 0, 0, 1, 3),
            (1, 2, 229, 727, 0, 0, 0, 2),
            (2, 1, -12, 12, 0, 0, 0, 3),
            (2, 2, 340, 1075, 1, 0, 0, 2),
        ],
    )


def test_resume_reruns_only_incomplete_or_stale_stages(spark, paths, out):
    store = StageStore(spark, out)
    # An uncompressed file with a .gz extension makes the profiles stage fail.
    corrupt_file = Path(
        write_lines(Path(paths.users, "late.xml.gz"), ["not compressed"])
    )
    with pytest.raises(Exception, match="late.xml.gz"):
        chain.label_dumps(paths, store)
    corrupt_file.unlink()
    write_lines(Path(out, "profiles", "part-0.parquet"), ["half written"])
    with pytest.raises(FileNotFoundError):
        store.read("profiles")
    quarantine_before = sorted(Path(out, "quarantine", "posts").iterdir())

    assert chain.label_dumps(paths, store, resume=True) == {
        "tier_counts",
        "post_counts",
    }
    assert sorted(Path(out, "quarantine", "posts").iterdir()) == quarantine_before
    assert_rows(
        store.read("labels").select("user_id", "score", "label"), EXPECTED_LABELS
    )
    assert chain.label_dumps(paths, store, resume=True) == ALL_STAGES
    assert chain.label_dumps(paths, store, (1, 2), resume=True) == ALL_STAGES - {
        "labels"
    }

    write_lines(Path(paths.posts, "more.xml"), ['<row OwnerUserId="6" />'])
    assert chain.label_dumps(paths, store, resume=True) == {"tier_counts"}
    resumed_labels = collect_row_counts(store.read("labels"))
    assert len(resumed_labels) == 6
    assert chain.label_dumps(paths, store) == set()
    assert collect_row_counts(store.read("labels")) == resumed_labels


def test_threads_identify_first_and_best_answers(spark, paths, out, caplog):
    def build_post_xml(post_id, post_type, second, **extra_attributes):
        attributes = "".join(
            f' {name}="{value}"' for name, value in extra_attributes.items()
        )
        created_at = f"2020-01-01T00:00:{second:06.3f}"
        return f'<row Id="{post_id}" PostTypeId="{post_type}" CreationDate="{created_at}"{attributes}/>'

    records = [
        build_post_xml(10, 1, 5, OwnerUserId=1),
        build_post_xml(11, 1, 0),
        build_post_xml(12, 2, 4.5, ParentId=10, Score=1, OwnerUserId=99),
        build_post_xml(13, 2, 4.5, ParentId=10, Score=7, OwnerUserId=3),
        build_post_xml(13, 2, 4.5, ParentId=10, Score=10, OwnerUserId=2),
        build_post_xml(14, 2, 99, ParentId=10, Score=7, OwnerUserId=2),
        build_post_xml(15, 2, 0, ParentId=12),
        build_post_xml(16, 2, 0),
    ]
    write_lines(Path(paths.posts, "threads.xml"), records)
    main(["question-threads", paths.users, paths.posts, paths.badges, out])

    assert_rows(
        spark.read.parquet(f"{out}/threads"),
        [
            (10, "Bad", 3, 1, 1, 12, "Unlabelled", 13, "Good", -500),
            (11, "Ownerless", 0, 0, 0, None, None, None, None, None),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{out}/orphan_answers").select("post_id"), [(15,), (16,)]
    )
    assert "2 answers have no question" in caplog.text


def test_orphan_answers_are_deduplicated_and_include_metadata_and_label(
    spark, paths, out
):
    # Synthetic answers: one is an exact duplicate, the other has two conflicting records.
    records = [
        *['<row Id="20" PostTypeId="2" ParentId="9" OwnerUserId="3" CommentCount="4"/>']
        * 2,
        '<row Id="21" PostTypeId="2" Score="1"/><row Id="21" PostTypeId="2" Score="2"/>',
    ]
    write_lines(Path(paths.posts, "orphans.xml"), records)
    assert build_threads(spark, paths, out).report == ["2 answers have no question"]

    orphans_df = spark.read.parquet(f"{out}/orphan_answers")
    assert orphans_df.columns == ["post_id", *POST_METADATA_COLUMNS, "owner_label"]
    assert_rows(
        orphans_df,
        [
            (20, 2, 9, 3, None, 4, None, "Good"),
            (21, 2, None, None, 2, None, None, "Ownerless"),
        ],
    )


def test_threads_scan_post_dump_once(spark, paths, out):
    # The synthetic bodies make the dump far larger than all other inputs to the job.
    records = [
        f'<row Id="{n}" OwnerUserId="1" Body="{"x" * 10_000}"/>'
        for n in range(10, 1000)
    ]
    dump_file = Path(write_lines(Path(paths.posts, "long.xml"), records))
    bytes_read_before = get_file_bytes_read(spark)
    build_threads(spark, paths, out)
    assert (
        1
        <= (get_file_bytes_read(spark) - bytes_read_before) / dump_file.stat().st_size
        < 1.5
    )


def test_threads_post_counts_and_rejects_match_standalone_pipeline(
    spark, paths, out, tmp_path
):
    # Synthetic bad records: an invalid or missing ID, owner or both, a duplicate and a truncated line.
    records = [
        '<row Id="x" OwnerUserId="6"/><row Id="30" OwnerUserId="x"/><row Id="" />',
        *['<row Id="31" OwnerUserId="6"/>'] * 2,
        '<row Id="32" OwnerUserId="6"',
        "",
    ]
    write_lines(Path(paths.posts, "odd +1.xml"), records)
    standalone_dir = str(tmp_path / "alone")
    chain.label_dumps(paths, StageStore(spark, standalone_dir))

    expected_rejects = {
        "post_ids": {"bad_number": 2, "missing_attribute": 13, "not_a_row": 5}
    }
    assert build_threads(spark, paths, out).rejects == expected_rejects
    for table in ("post_counts", "labels", "quarantine/posts"):
        actual_df, expected_df = (
            spark.read.parquet(f"{output_dir}/{table}")
            for output_dir in (out, standalone_dir)
        )
        assert (actual_df.schema, collect_row_counts(actual_df)) == (
            expected_df.schema,
            collect_row_counts(expected_df),
        )
    quarantined = collect_row_counts(spark.read.parquet(f"{out}/quarantine/post_ids"))
    assert quarantined["odd +1.xml", '<row Id="x" OwnerUserId="6"/>', "bad_number"] == 1
    assert build_threads(spark, paths, standalone_dir).rejects == expected_rejects


def test_threads_count_post_file_added_at_job_start(spark, paths, out, monkeypatch):
    def add_file_then_fingerprint(*args):
        write_lines(Path(paths.posts, "late.xml"), ['<row OwnerUserId="6" />'])
        return files_fingerprints(*args)

    monkeypatch.setattr(chain, "files_fingerprints", add_file_then_fingerprint)
    build_threads(spark, paths, out)
    assert (6, 1) in collect_row_counts(StageStore(spark, out).read("post_counts"))


def test_threads_detect_hot_owner_key_without_recounting_posts(
    spark, paths, out, no_broadcasts
):
    # Synthetic posts: enough questions to change user 3's label to Bad, plus duplicated answers.
    questions = [
        f'<row Id="{n}" PostTypeId="1" OwnerUserId="3"/>' for n in range(100, 200)
    ]
    answers = [
        '<row Id="10" PostTypeId="2" ParentId="100" OwnerUserId="1"/>',
        '<row Id="11" PostTypeId="2" ParentId="100" Score="1"/>',
        '<row Id="12" PostTypeId="2" OwnerUserId="3"/>',
    ]
    write_lines(Path(paths.posts, "busy.xml"), questions + answers * 2)
    plans = []
    with watched_plans(plans.append):
        result = build_threads(spark, paths, out)

    answered_df = result.output.filter("answer_count > 0 OR asker_label <> 'Bad'")
    assert_rows(answered_df, [(100, "Bad", 2, 0, 1, None, None, 11, "Ownerless", None)])
    orphans_df = spark.read.parquet(f"{out}/orphan_answers")
    assert_rows(orphans_df.select("post_id", "owner_label"), [(12, "Bad")])
    plan_text = "".join(plans)
    assert (
        "PushedFilters: [IsNotNull(owner_user_id), Not(EqualTo(owner_user_id,3))"
        in plan_text
    )
    assert not re.search(r"Expand .*owner_user_id", plan_text)


def test_clustering_too_few_users_exits_with_clear_error(spark, tmp_path, out):
    profiles_file = write_lines(tmp_path / "profiles.txt", [])
    with pytest.raises(SystemExit, match="2 clusters need 2 distinct scores"):
        main(["cluster", profiles_file, out])
