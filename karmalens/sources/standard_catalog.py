"""The default badge catalog, used by the dump jobs when none is provided."""

from pyspark.sql import DataFrame, SparkSession

from karmalens import schemas
from karmalens.session import create_local_df

# The standard badges as (name, type, colour). Type 0 is a question badge and 1 an answer badge;
# colour 1 is bronze, 2 silver, 3 gold and -1 unscored.
STANDARD_BADGES = (
    ("Altruist", 0, 1),
    ("Benefactor", 0, 1),
    ("Curious", 0, 1),
    ("Inquisitive", 0, 2),
    ("Socratic", 0, 3),
    ("Favorite Question", 0, 2),
    ("Stellar Question", 0, 3),
    ("Investor", 0, 1),
    ("Nice Question", 0, 1),
    ("Good Question", 0, 2),
    ("Great Question", 0, 3),
    ("Popular Question", 0, 1),
    ("Notable Question", 0, 2),
    ("Famous Question", 0, 3),
    ("Promoter", 0, 1),
    ("Scholar", 0, 1),
    ("Student", 0, 1),
    ("Tumbleweed", 0, -1),
    ("Enlightened", 1, 2),
    ("Explainer", 1, 1),
    ("Refiner", 1, 2),
    ("Illuminator", 1, 3),
    ("Generalist", 1, 2),
    ("Guru", 1, 2),
    ("Nice Answer", 1, 1),
    ("Good Answer", 1, 2),
    ("Great Answer", 1, 3),
    ("Populist", 1, 3),
    ("Reversal", 1, 3),
    ("Revival", 1, 1),
    ("Necromancer", 1, 2),
    ("Self-Learner", 1, 1),
    ("Teacher", 1, 1),
    ("Tenacious", 1, 2),
    ("Unsung Hero", 1, 3),
)


def create_standard_catalog(spark: SparkSession) -> DataFrame:
    """Create a catalog DataFrame from the standard badges."""
    rows = [
        (catalog_id, *badge)
        for catalog_id, badge in enumerate(STANDARD_BADGES, start=1)
    ]
    return create_local_df(spark, rows, schemas.CATALOG_SCHEMA)
