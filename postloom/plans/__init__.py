"""Predefined reports and jobs, each a function of a SparkSession, an input directory and options.

Every plan returns a DataFrame. Plans that write data take an `output` directory, which defaults to
a new directory under `spark.checkpoint.dir`. Loads, streams and persisted tables can reuse an
output directory; one-off outputs need a new one. `python -m postloom` runs any plan by name.
"""

from datetime import UTC, datetime

# Plans never read the system clock, so reruns and backfills are deterministic. Schedulers pass
# their run time; this is the default when none is given.
AS_OF = datetime(2026, 7, 4, tzinfo=UTC)
