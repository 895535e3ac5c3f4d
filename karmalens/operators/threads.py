"""Aggregate questions and answers into threads. ``posts`` must have one row per post."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count_if, expr, struct, when

from karmalens.operators.joins import lookup_join
from karmalens.operators.posts import IS_ANSWER, IS_QUESTION
from karmalens.schemas import BAD, GOOD
from karmalens.sources.scratch import materialize


def question_threads(posts: DataFrame) -> DataFrame:
    """Summarize the answers to each question.

    Returns answer counts by ``owner_label``, the first and top-scoring answers, and the time to
    the first answer. Ties are broken by the lowest post id. Partial aggregation reduces each
    task's posts to one row per question before the shuffle, so a question may have any number of
    answers.
    """
    is_question = expr(IS_QUESTION)
    is_answer = expr(IS_ANSWER)
    label = col("owner_label")
    # Bitwise NOT reverses the score order and, unlike negation, cannot overflow.
    sort_keys = {"first": col("created_at"), "top": bitwise_not("post_score")}
    answer_aggs = (
        F.min(
            when(is_answer & sort_key.isNotNull(), struct(sort_key, "post_id", label))
        ).alias(name)
        for name, sort_key in sort_keys.items()
    )
    threads = _aggregate_by_thread(
        posts,
        F.max(when(is_question, label)).alias("asker_label"),
        F.max(when(is_question, col("created_at"))).alias("asked_at"),
        count_if(is_answer).alias("answer_count"),
        count_if(is_answer & (label == GOOD)).alias("good_answers"),
        count_if(is_answer & (label == BAD)).alias("bad_answers"),
        *answer_aggs,
    )
    return threads.filter("is_asked").selectExpr(
        "question_id",
        "asker_label",
        "answer_count",
        "good_answers",
        "bad_answers",
        "first.post_id AS first_answer_id",
        "first.owner_label AS first_label",
        "top.post_id AS top_answer_id",
        "top.owner_label AS top_label",
        "(first.created_at - asked_at) div INTERVAL 1 MILLISECOND AS wait_ms",
    )


def find_orphan_answers(posts: DataFrame) -> DataFrame:
    """Return the answers whose parent is missing or is not a question.

    Invalid parents are identified from ids alone. As long as they are small enough to broadcast,
    the full answer rows are not shuffled.
    """
    invalid_parents = (
        _aggregate_by_thread(posts)
        .filter("NOT is_asked")
        .withColumnRenamed("question_id", "parent_id")
    )
    parent_lookup = materialize(invalid_parents, "unasked")
    answers = lookup_join(
        posts.filter(IS_ANSWER), "parent_id", parent_lookup, how="left"
    )
    return answers.filter("parent_id IS NULL OR NOT is_asked").select(*posts.columns)


def _aggregate_by_thread(posts: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate each question with its answers. ``is_asked`` is false if the question is missing."""
    return (
        posts.filter(f"{IS_QUESTION} OR {IS_ANSWER}")
        .groupBy(expr(f"if({IS_QUESTION}, post_id, parent_id) AS question_id"))
        .agg(expr(f"bool_or({IS_QUESTION}) AS is_asked"), *agg_exprs)
    )
