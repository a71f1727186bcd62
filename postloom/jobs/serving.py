"""Small serving tables that dashboards query instead of the full history. Refreshes are atomic."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DateType, IntegerType

from postloom.operators import authors, charts, sketches
from postloom.schemas import INTEGER, TEXT, struct_of
from postloom.sources.bucket import Bucket
from postloom.sources.partitioned import PartitionedTable
from postloom.sources.versioned import KeyedTable

MONTHLY_RANK_SCHEMA = struct_of(
    month=TEXT,
    position=IntegerType(),
    username=TEXT,
    tweet_count=INTEGER,
    total_engagement=INTEGER,
)
DAILY_SKETCH_SCHEMA = struct_of(
    tweet_date=DateType(), tweet_count=INTEGER, handles=BinaryType()
)


def chart_datasets_table(bucket: Bucket) -> PartitionedTable:
    """Return the table of chart data points, partitioned by chart."""
    root = f"{bucket.root}/tables/charts"
    return PartitionedTable(bucket.spark, root, charts.CHART_POINT, ("chart",))


def refresh_charts(posts: DataFrame, bucket: Bucket) -> DataFrame:
    """Overwrite all ten chart datasets and return their data points."""
    table = chart_datasets_table(bucket)
    table.replace(charts.chart_points(posts))
    return table.read()


def read_dashboard(bucket: Bucket, name: str) -> DataFrame:
    """Read the data points for one of `charts.DASHBOARDS`, scanning only its charts' partitions."""
    return chart_datasets_table(bucket).read(
        (chart,) for chart in charts.DASHBOARDS[name]
    )


def monthly_ranking_table(bucket: Bucket) -> KeyedTable:
    """Return the table of top handles by engagement for each month."""
    return bucket.keyed_table(
        "top_users_monthly", MONTHLY_RANK_SCHEMA, "month", "position"
    )


def refresh_monthly_ranking(
    posts: DataFrame, bucket: Bucket, top_n: int = 1000
) -> DataFrame:
    """Overwrite the monthly ranking and return it."""
    table = monthly_ranking_table(bucket)
    table.replace(authors.top_handles_by_month(posts, top_n))
    return table.read()


def handle_sketches_table(bucket: Bucket) -> KeyedTable:
    """Return the table of daily sketches used to estimate distinct active handles in any period."""
    return bucket.keyed_table("handle_sketches", DAILY_SKETCH_SCHEMA, "tweet_date")


def refresh_handle_sketches(posts: DataFrame, bucket: Bucket) -> DataFrame:
    """Upsert one sketch per day and return all sketches. `posts` must contain complete days."""
    table = handle_sketches_table(bucket)
    table.upsert(sketches.daily_handle_sketches(posts))
    return table.read()
