"""Test source mixing against a reference that sorts each source by its sampling hash."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from karmalens.llm import mixing
from karmalens.llm.mixing import (
    compute_capped_targets,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from karmalens.session import overridden, create_local_df
from tests.llm.support import documents
from tests.support import assert_rows, get_physical_plan

WEIGHTS = {"big": 1, "mid": 2, "tiny": 3, None: 1, "blank": 1}


def corpus(spark):
    rng = random.Random(6)
    sources = (
        ["big"] * 900 + ["mid"] * 300 + ["tiny"] * 3 + [None] * 200 + ["unweighted"] * 9
    )
    rows = [
        (n, "w\t" * rng.randrange(40), "en", source) for n, source in enumerate(sources)
    ]
    return documents(spark, [*rows, (None, None, "en", "blank")])


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes = create_local_df(
        spark, [("a", 1000), ("b", 10), ("c", 100)], "source string, size bigint"
    )
    for share, largest_target in ((1, 780.0), (9, 3000.0)):
        targets = compute_capped_targets(sizes, {"a": 1, "b": 2, "c": 1}, share, 3)
        assert_rows(
            targets, [("a", 1000, largest_target), ("b", 10, 30.0), ("c", 100, 300.0)]
        )


def test_weights_table_allows_nulls_duplicates_and_missing_sources(spark):
    sizes = create_local_df(
        spark, [(None, 50), ("", 30), ("c", 20)], "source string, size bigint"
    )
    rows = [(None, 0.25), ("", 0.5), ("", 0.25), ("c", None), ("absent", 5.0)]
    targets = compute_capped_targets(
        sizes, create_local_df(spark, rows, "source string, weight double"), 1, 3
    )
    assert_rows(
        targets, [(None, 50, 25.0), ("", 30, 75.0), ("c", 20, 0.0), ("absent", 0, 0.0)]
    )
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets(sizes, {"c": -1}, 1, 3)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", "en", name) for name in [None, "b", "a10", "a2", "Z", "b"]]
    )
    weights = dict(assign_cyclic_weights(docs, (1, 2, 3)).collect())
    assert weights == {"Z": 1, "a10": 2, "a2": 3, "b": 1, None: 2}


def test_mix_is_unchanged_without_broadcast_joins(spark):
    names = [*sorted(f"site{n}" for n in range(500)), "\uffff", "\U00010000", None]
    sources = names * 4 + [None] * 1000
    docs = documents(
        spark, [(n, "w " * (n % 17), "en", name) for n, name in enumerate(sources)]
    )
    plan = plan_mix(docs, dict(zip(names, cycle((1, 2, 3))))).collect()
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        weights = assign_cyclic_weights(docs, (1, 2, 3))
        assert_rows(plan_mix(docs, weights), [*map(tuple, plan)])
        mix = mix_sources(docs, weights)
        expected = [(row.doc_id, n + 1) for row in plan for n in range(row.copies)]
        assert_rows(mix.select("doc_id", "epoch"), expected)
        assert "Sort" not in get_physical_plan(mix)


def test_sampling_thresholds_minimize_deviation_from_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 4)
    docs = corpus(spark)
    sampling_hash = shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4).alias(
        "draw"
    )
    plan = (
        plan_mix(docs, WEIGHTS)
        .join(docs.select("doc_id", sampling_hash), "doc_id")
        .orderBy("draw")
    )
    rows = plan.collect()
    for source in ("big", "mid", "tiny", None, "unweighted"):
        source_rows = [row for row in rows if row.source == source and row.size]
        copies, target = [row.copies for row in source_rows], round(
            source_rows[0].target
        )
        assert copies == sorted(copies, reverse=True)
        assert copies[0] <= min(copies[-1] + 1, 3)
        prefix_sums = accumulate([row.size for row in source_rows] * 3, initial=0)
        sampled_words = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_words - target) == min(
            abs(words - target) for words in prefix_sums
        )


def test_mix_matches_plan_grows_with_budget_and_ignores_partitioning(spark):
    docs = corpus(spark)
    copies = dict(plan_mix(docs, WEIGHTS).select("doc_id", "copies").collect())
    expected = [
        (doc_id, n + 1) for doc_id, count in copies.items() for n in range(count)
    ]
    assert_rows(
        mix_sources(docs.repartition(5), WEIGHTS).select("doc_id", "epoch"), expected
    )
    half_mix = mix_sources(docs, WEIGHTS, share=0.5)
    assert Counter(row.doc_id for row in half_mix.collect()) < Counter(copies)
    assert "hashpartitioning" not in get_physical_plan(half_mix)
    assert "Sort" not in get_physical_plan(half_mix)
