"""DuckDB SQL for the expected scaled features."""

from karmalens.queries.shared_sql import FEATURES


def _z_score(kind: str) -> str:
    ratio_col = f"{kind}_ratio"
    log_expr = f"sign({ratio_col}) * ln(1 + abs({ratio_col}))"
    return f"""
    CASE WHEN min({ratio_col}) OVER () = max({ratio_col}) OVER () THEN 0
         ELSE ({log_expr} - avg({log_expr}) OVER ()) / stddev_pop({log_expr}) OVER () END AS {kind}_z"""


SCALED_FEATURES = f"""
SELECT user_id, {", ".join(map(_z_score, ("vote", "post", "question", "answer")))}
FROM ({FEATURES})"""
