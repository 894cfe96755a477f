"""Column functions: built-in Spark expressions only, so they stay inside code generation."""

from trendlake.functions.durations import to_hours
from trendlake.functions.names import is_hashtag
from trendlake.functions.paths import path_parts, snapshot_path
from trendlake.functions.sampling import keep_below, sample_bucket
from trendlake.functions.time import local_parts, parse_utc, to_local, utc_wall_clock

__all__ = [
    "is_hashtag",
    "keep_below",
    "local_parts",
    "parse_utc",
    "path_parts",
    "sample_bucket",
    "snapshot_path",
    "to_hours",
    "to_local",
    "utc_wall_clock",
]
