"""Shared DuckDB SQL fragments for building expected results.

These are simple row-level reference implementations that share no logic with the Spark code.
"""

TIER_COLUMNS = "q_bronze, q_silver, q_gold, a_bronze, a_silver, a_gold"
RATIO_COLUMNS = "vote_ratio, post_ratio, question_ratio, answer_ratio"
SCORE_DISTANCE = "abs(list_sum(vector) - list_sum(centre))"
SQUARED_DISTANCE = " + ".join(
    f"(vector[{axis}]::HUGEINT - centre[{axis}]) * (vector[{axis}] - centre[{axis}])"
    for axis in range(1, 5)
)
CENTROID_COLUMNS = ", ".join(
    f"centroids[cluster][{axis}] AS {ratio}"
    for axis, ratio in enumerate(RATIO_COLUMNS.split(", "), start=1)
)


def join_badge_catalog(
    awards: str, catalog: str = "badge_catalog", order: str = "DESC"
) -> str:
    """Build SQL that enriches each award with ``kind``, ``colour`` and ``is_scored``."""
    return f"""
    SELECT award.*, entry.kind, entry.colour,
           coalesce(entry.colour BETWEEN 1 AND 3 AND award.user_id IS NOT NULL, false) AS is_scored
    FROM {awards} award
    LEFT JOIN (
        SELECT badge_name, colour,
               CASE WHEN badge_type = 0 THEN 'question' ELSE 'answer' END AS kind
        FROM {catalog}
        QUALIFY row_number() OVER (PARTITION BY badge_name ORDER BY catalog_id {order}) = 1
    ) entry ON entry.badge_name = award.badge_name"""


def tier_counts(enriched_awards_sql: str) -> str:
    """Build SQL for the six tier counts of each user with a scored award."""
    count_exprs = ", ".join(
        f"count(*) FILTER (kind = '{kind}' AND colour = {colour}) AS {kind[0]}_{tier}"
        for kind in ("question", "answer")
        for colour, tier in enumerate(("bronze", "silver", "gold"), start=1)
    )
    return f"SELECT user_id, {count_exprs} FROM ({enriched_awards_sql}) WHERE is_scored GROUP BY user_id"


def post_counts(posts: str) -> str:
    """Build SQL that counts post rows per owner."""
    return f"""
    SELECT owner_user_id AS user_id, count(*) AS post_count
    FROM {posts} WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id"""


LOOKED_UP_AWARDS = join_badge_catalog("badge_awards")
TIER_COUNTS = tier_counts(LOOKED_UP_AWARDS)
POST_COUNTS = post_counts("forum_posts")


def profiles(
    users: str, tier_counts_sql: str = TIER_COUNTS, post_counts_sql: str = POST_COUNTS
) -> str:
    """Build SQL for the profile of each complete user record with a scored award and a post."""
    return f"""
    SELECT user_id, reputation, up_votes, down_votes, {TIER_COLUMNS}, post_count,
           reputation // post_count AS post_ratio
    FROM {users} JOIN ({tier_counts_sql}) USING (user_id) JOIN ({post_counts_sql}) USING (user_id)
    WHERE reputation IS NOT NULL AND up_votes IS NOT NULL AND down_votes IS NOT NULL"""


def excluded_users(users: str, posts: str, enriched_awards_sql: str) -> str:
    """Build SQL for user IDs without a profile, with the exclusion reason and activity counts."""
    profiles_sql = profiles(users, tier_counts(enriched_awards_sql), post_counts(posts))
    return f"""
    WITH known AS (
        SELECT DISTINCT user_id, list_count([reputation, up_votes, down_votes]) AS measures
        FROM {users}),
    won AS (
        SELECT user_id, count(*) AS awards, count(*) FILTER (is_scored) AS scored
        FROM ({enriched_awards_sql}) GROUP BY user_id)
    SELECT user_id,
           CASE WHEN measures IS NULL THEN 'no_user' WHEN measures < 3 THEN 'incomplete_user'
                WHEN coalesce(scored, 0) = 0 THEN 'no_scored_badge' ELSE 'no_post' END AS reason,
           coalesce(post_count, 0) AS post_count, coalesce(awards, 0) AS award_count,
           coalesce(scored, 0) AS scored_count
    FROM known FULL JOIN won USING (user_id) FULL JOIN ({post_counts(posts)}) USING (user_id)
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ({profiles_sql}))"""


def with_features(profiles_sql: str) -> str:
    """Build SQL that adds the vote, question and answer ratios and the score to profiles."""
    return f"""
    SELECT *, up_votes - down_votes AS vote_ratio,
           (q_bronze + 2 * q_silver + 3 * q_gold) // 6 AS question_ratio,
           (a_bronze + 2 * a_silver + 3 * a_gold) // 6 AS answer_ratio,
           vote_ratio + post_ratio + question_ratio + answer_ratio AS score
    FROM ({profiles_sql})"""


PROFILES = profiles("forum_users")
FEATURES = with_features(PROFILES)


def kmeans_cte(
    features_sql: str,
    fit_no: str = "0",
    seeds: tuple[str, ...] = ("50", "100"),
    distance: str = SCORE_DISTANCE,
    start: str | None = None,
) -> str:
    """Build a recursive CTE that fits k-means per ``fit_no``, tracking every row in each iteration.

    ``drawn`` holds the users sampled as initial centroids.
    ``history`` holds each row's cluster assignment after each iteration.
    ``fitted`` holds the input rows with their final cluster, label, centroids and ``rounds``.
    """
    k = len(seeds)
    seed_ctes = "".join(f""",
    drawn_{cluster} AS (
        SELECT * FROM drawn_{cluster - 1}
        UNION ALL
        SELECT *, {cluster} AS cluster
        FROM points ANTI JOIN drawn_{cluster - 1} USING (fit_no, score)
        QUALIFY row_number() OVER (
            PARTITION BY fit_no ORDER BY md5(({seed}) || ':' || user_id), user_id, score, vector
        ) = 1)""" for cluster, seed in enumerate(seeds, start=1))
    sampled_centroids_sql = f"""
        SELECT fit_no, list(vector ORDER BY cluster) AS centroids
        FROM drawn GROUP BY fit_no HAVING count(*) = {k}"""
    centroid_exprs = ", ".join(_centroid_expr(cluster) for cluster in range(1, k + 1))
    distances_expr = (
        f"list_transform(centroids, lambda centre: {distance}) AS distances"
    )
    nearest_expr = (
        f"({k} + 1 - list_position(list_reverse(distances), list_min(distances)))::INT"
    )
    return f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT *, {fit_no} AS fit_no, [{RATIO_COLUMNS}] AS vector, row_number() OVER () AS row_no
        FROM ({features_sql})),
    drawn_0 AS (SELECT *, 0 AS cluster FROM points WHERE false){seed_ctes},
    drawn AS (SELECT * FROM drawn_{k}),
    history AS (
        SELECT fit_no, row_no, vector, 0 AS iteration, centroids,
               NULL::INT AS previous_cluster, {nearest_expr} AS cluster
        FROM (SELECT *, {distances_expr} FROM points JOIN ({start or sampled_centroids_sql}) USING (fit_no))
        UNION ALL
        SELECT fit_no, row_no, vector, iteration + 1, centroids, cluster,
               CASE WHEN distances[cluster] = list_min(distances) THEN cluster ELSE {nearest_expr} END
        FROM (SELECT *, {distances_expr} FROM (
            SELECT * REPLACE ([{centroid_exprs}] AS centroids)
            FROM history WHERE iteration < 1000
            WINDOW fit AS (PARTITION BY fit_no)
            QUALIFY bool_or(cluster IS DISTINCT FROM previous_cluster) OVER fit))),
    fitted AS (
        SELECT points.*, cluster, centroids, iteration AS rounds,
               list_transform(centroids, lambda centre: list_sum(centre)::BIGINT) AS centre_scores,
               if(cluster = list_position(centre_scores, list_max(centre_scores)), 'Good', 'Bad')
                   AS label
        FROM history JOIN points USING (row_no)
        QUALIFY iteration = max(iteration) OVER (PARTITION BY history.fit_no))"""


def _centroid_expr(cluster: int) -> str:
    cluster_filter = f"FILTER (cluster = {cluster}) OVER fit"
    mean_exprs = ", ".join(
        f"coalesce(sum(vector[{axis}]) {cluster_filter} // nullif(count(*) {cluster_filter}, 0), "
        f"centroids[{cluster}][{axis}])::BIGINT"
        for axis in range(1, 5)
    )
    return f"[{mean_exprs}]"


DEFAULT_FIT = kmeans_cte(FEATURES)
LABELS = f"{DEFAULT_FIT} SELECT user_id, score, cluster, label FROM fitted"
MODEL = f"{DEFAULT_FIT} SELECT DISTINCT fit_no, centroids, centre_scores FROM fitted"


def with_predictions(features_sql: str) -> str:
    """Build SQL that adds the default model's ``cluster``, ``label`` and ``margin`` to scored rows."""
    return f"""
    SELECT *, if(abs(score - centres[1]) < abs(score - centres[2]), 1, 2) AS cluster,
           if((cluster = 1) = (centres[1] >= centres[2]), 'Good', 'Bad') AS label,
           abs(score - centres[3 - cluster]) - abs(score - centres[cluster]) AS margin
    FROM (SELECT *, (SELECT centre_scores FROM ({MODEL})) AS centres FROM ({features_sql}))"""
