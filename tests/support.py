"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from karmalens import schemas
from karmalens.session import create_local_df

TABLE_SCHEMAS = {
    "forum_users": schemas.USERS_SCHEMA,
    "forum_posts": schemas.POSTS_SCHEMA,
    "badge_awards": schemas.AWARDS_SCHEMA,
    "badge_catalog": schemas.CATALOG_SCHEMA,
    "user_updates": schemas.UPDATES_SCHEMA,
    "user_reviews": schemas.REVIEWS_SCHEMA,
    "users_dump": schemas.DUMP_LINES_SCHEMA,
    "posts_dump": schemas.DUMP_LINES_SCHEMA,
    "badges_dump": schemas.DUMP_LINES_SCHEMA,
    "catalog_dump": schemas.DUMP_LINES_SCHEMA,
    "stage_exports": schemas.STAGE_LINES_SCHEMA,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_parquet(path, rows, ddl):
    """Write row tuples to a single Parquet file with the given DDL schema."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_site(data_dir, **tables):
    """Write all site tables to a data directory and return its path. Omitted tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        write_parquet(Path(data_dir, f"{name}.parquet"), tables.get(name, []), ddl)
    return str(data_dir)


def write_lines(path, lines):
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_sorted_lines(path):
    """Return the sorted lines of all part files in a text output directory."""
    text = "".join(part.read_bytes().decode() for part in Path(path).glob("part-*"))
    return sorted(text.split("\n")[:-1])


def run_duckdb(data_dir, sql):
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table.stem} AS FROM '{table}'")
    return connection.execute(sql)


def collect_row_counts(df):
    """Collect a DataFrame's rows into a Counter of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, ignoring order and float rounding."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(expected)
    assert [pair for pair in zip(actual, expected) if not _rows_approx_equal(*pair)][
        :5
    ] == []


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_duckdb(data_dir, sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows(df, expected.fetchall())


def create_features_df(spark, vectors):
    """Create a features DataFrame with user IDs from 0. An integer sets only the post ratio."""
    rows = [
        (user_id, *vector, sum(vector))
        for user_id, vector in enumerate(map(as_vector, vectors))
    ]
    return create_local_df(
        spark, rows, schemas.build_ddl(["user_id", *schemas.FEATURE_AND_SCORE_COLUMNS])
    )


def as_vector(value):
    """Convert a sequence of four features, or an integer score, to a feature tuple."""
    return (0, value, 0, 0) if isinstance(value, int) else tuple(value)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_bytes_read(spark):
    """Return the total bytes a local session has read from input and table files so far."""
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() for stats in fs_stats)


@contextmanager
def watched_plans(inspect):
    """Call ``inspect`` with the physical plan of every DataFrame written or collected in the block."""
    write = DataFrame.write.fget
    collect = DataFrame.collect

    def wrap_action(action):
        def wrapper(df):
            inspect(get_physical_plan(df))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(wrap_action(write)))
        patch.setattr(DataFrame, "collect", wrap_action(collect))
        yield


def _row_sort_key(row):
    return [(v is None, 0 if v is None or isinstance(v, float) else v) for v in row]


def _rows_approx_equal(actual, expected):
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
