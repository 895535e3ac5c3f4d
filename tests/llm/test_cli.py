"""End-to-end tests for each corpus job, from Parquet input to published output."""

import pytest

from karmalens.llm.cli import main
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import assert_rows, write_parquet

STORY = generate_text(1, 90)
ITEM = generate_text(2, 54)
# All rows, including the chat turns, are synthetic.
TABLES = {
    "docs": (
        [
            (0, STORY, "en", "web"),
            (1, STORY, "en", "web"),
            (2, f"{STORY} MIT license", "en", "web"),
            (3, " ".join(ITEM.split()[:30]), "en", "quiz"),
            (4, None, None, None),
        ],
        DOCUMENTS_SCHEMA,
    ),
    "labels": ([], "doc_id bigint, quality int, toxic int"),
    "items": ([(0, ITEM)], "item_id bigint, text string"),
    "weights": ([("quiz", 1)], "source string, weight int"),
    "pages": (
        [(0, "http://a.org/"), (1, "http://b.org/")],
        "page_id bigint, url string",
    ),
    "rules": ([("allow", "b.org", None)], "verdict string, host string, path string"),
    "turns": (
        [(7, 0, "user", "Hi"), (7, 1, "assistant", "Hello")],
        "conv_id bigint, turn int, role string, text string",
    ),
}


@pytest.mark.parametrize(
    ("command", "condition", "ids"),
    [
        ("quality docs labels", "true", [0, 1, 2, 3]),
        ("exact-dedup docs", "true", [1, 2, 3, 4]),
        ("near-dedup docs --threshold 0.9", "true", [0, 3, 4]),
        ("cut-repeats docs --min-bytes 80", "string(kept) = ' MIT license'", [2]),
        ("decontaminate docs items", "true", [0, 1, 2, 4]),
        ("mix docs weights --max-epochs 2", "true", [3, 3]),
        ("score docs docs --order 2", "n_symbols > 1 AND log10_prob < 0", [0, 1, 2, 3]),
        ("licenses docs", "array_contains(matches.label, 'mit')", [2]),
        ("urls pages rules --default block", "verdict = 'allow'", [1]),
        ("chats turns", "loss AND text = 'Hello'", [7]),
    ],
)
def test_job_writes_expected_output(spark, tmp_path, command, condition, ids):
    job_name, *args = command.split()
    input_paths = {
        name: tmp_path / f"{name}.parquet" for name in TABLES if name in args
    }
    for name, path in input_paths.items():
        write_parquet(path, *TABLES[name])
    main(
        [
            job_name,
            *(str(input_paths.get(arg, arg)) for arg in args),
            str(tmp_path / "out"),
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "out" / job_name)).filter(condition)
    assert_rows(result_df.select(result_df.columns[0]), [(value,) for value in ids])
