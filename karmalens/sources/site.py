"""Reader for the Parquet tables in a site's data directory."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, format_string, row_number

from karmalens import schemas
from karmalens.session import run_concurrently
from karmalens.sources import storage
from karmalens.sources.outputs import publish_text
from karmalens.sources.scratch import materialize, create_scratch_dir


@dataclass(frozen=True)
class Site:
    """Reads ``<folder>/<table>.parquet`` (a file or directory) with the table's explicit schema."""

    spark: SparkSession
    folder: str

    def users(self) -> DataFrame:
        """Read the users table, which has one row per user."""
        return self._table("forum_users", schemas.USERS_SCHEMA)

    def posts(self) -> DataFrame:
        """Read the posts table. Redelivered posts appear as duplicate rows with the same ID."""
        return self._table("forum_posts", schemas.POSTS_SCHEMA)

    def awards(self) -> DataFrame:
        """Read the awards table. Redelivered awards appear as duplicate rows with the same ID."""
        return self._table("badge_awards", schemas.AWARDS_SCHEMA)

    def catalog(self) -> DataFrame:
        """Read the catalog of badge types and colours. A badge name can have multiple entries."""
        return self._table("badge_catalog", schemas.CATALOG_SCHEMA)

    def updates(self) -> DataFrame:
        """Read the user change records, including deletes."""
        return self._table("user_updates", schemas.UPDATES_SCHEMA)

    def reviews(self) -> DataFrame:
        """Read the moderator verdicts on users."""
        return self._table("user_reviews", schemas.REVIEWS_SCHEMA)

    def dump_lines(self, dump_name: str) -> DataFrame:
        """Read the archived lines of the users, posts, badges or catalog dump."""
        return self._table(f"{dump_name}_dump", schemas.DUMP_LINES_SCHEMA)

    def stage_lines(self, layout: str) -> DataFrame:
        """Read the archived lines of the stage export with the given layout."""
        return self._table("stage_exports", schemas.STAGE_LINES_SCHEMA).filter(
            col("layout") == layout
        )

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return storage.join(self.folder, f"{table_name}.parquet")

    def unpack_dumps(self, *dump_names: str) -> list[str]:
        """Extract archived dumps as text files into scratch directories and return their paths."""
        return self._unpack(
            {dump_name: self.dump_lines(dump_name) for dump_name in dump_names}
        )

    def unpack_dump_files(self, dump_name: str) -> str:
        """Extract an archived dump partitioned by source file, and return the scratch directory.

        Archived file names may not be valid paths, so the files are numbered in name order. Each
        becomes a directory of part files, so that no single task has to write a whole large file.
        """
        lines_df = self.dump_lines(dump_name)
        file_number = format_string(
            "%010d", row_number().over(Window.orderBy("file_name"))
        )
        file_names_df = (
            lines_df.select("file_name").distinct().withColumn("file", file_number)
        )
        output_dir = storage.join(create_scratch_dir(self.spark, "unpacked"), dump_name)
        numbered_df = lines_df.join(
            materialize(file_names_df, "names"), "file_name"
        ).select("line_text", "file")
        numbered_df.write.partitionBy("file").text(output_dir)
        return output_dir

    def unpack_stages(self, *layouts: str) -> list[str]:
        """Extract archived stages as text files into scratch directories and return their paths."""
        return self._unpack({layout: self.stage_lines(layout) for layout in layouts})

    def _unpack(self, lines_by_name: dict[str, DataFrame]) -> list[str]:
        output_dir = create_scratch_dir(self.spark, "unpacked")
        write_actions = (
            partial(publish_text, lines_df.select("line_text"), output_dir, name)
            for name, lines_df in lines_by_name.items()
        )
        return run_concurrently(self.spark, *write_actions)

    def _table(self, name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(self.path(name))
