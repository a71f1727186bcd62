import pytest


@pytest.fixture(autouse=True)
def few_tasks(set_conf):
    """Use few shuffle partitions: the corpora are small and each Python task has fixed overhead."""
    set_conf("spark.sql.shuffle.partitions", "3")
