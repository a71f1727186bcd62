"""Convert posts between nested, flat and serialised representations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, struct, to_json

from postloom.functions.columns import ColumnOrName, alias_columns
from postloom.schemas import COUNT_COLUMNS, FLAT_POST

# Maps source field names to stored column names where they differ.
STORED_COLUMN_NAMES = {"id": "tweet_id", "author_id": "user_id"}


def flatten(posts: DataFrame) -> DataFrame:
    """Flatten `public_metrics` into top-level columns and join non-null hashtags with commas."""
    passthrough_cols = [
        name for name in posts.columns if name not in ("public_metrics", "hashtags")
    ]
    metric_cols = [f"public_metrics.{name}" for name in COUNT_COLUMNS]
    return posts.select(
        *passthrough_cols, *metric_cols, concat_ws(",", "hashtags").alias("hashtags")
    )


def to_stored_rows(posts: DataFrame) -> DataFrame:
    """Convert nested posts, which must include their batch ID and time, to the storage schema.

    Extra columns are kept after the schema's columns.
    """
    flattened = flatten(posts).withColumnsRenamed(STORED_COLUMN_NAMES)
    extra_cols = [name for name in flattened.columns if name not in FLAT_POST.names]
    return flattened.select(*FLAT_POST.names, *extra_cols)


def to_documents(
    df: DataFrame, keep_cols: Sequence[str], fields: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return `keep_cols` and a compact JSON `document` of `fields`, omitting null fields."""
    document = to_json(struct(*alias_columns(**fields)), {"ignoreNullFields": "true"})
    return df.select(*keep_cols, document.alias("document"))
