"""Deterministic train/test split based only on the post id."""

from pyspark.sql import Column
from pyspark.sql.functions import substring, when

TRAIN = "train"
TEST = "test"


def split_by_id() -> Column:
    """Return 'test' for posts whose id ends in 8 or 9 (about 20%), and 'train' otherwise."""
    return when(substring("tweet_id", -1, 1).isin("8", "9"), TEST).otherwise(TRAIN)
