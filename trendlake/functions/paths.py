"""Lake file keys in the collectors' unpadded layout."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def snapshot_path(date: Column, category: Column, hour: Column, minute: Column) -> Column:
    """`data/{yyyy-MM-dd}/{category}/{hour}-h{minute}.parquet`, hour and minute unpadded."""
    return F.format_string(
        "data/%s/%s/%d-h%d.parquet", F.date_format(date, "yyyy-MM-dd"), category, hour, minute
    )


# Parts of a lake file key; the category is the third segment.
PATH_PATTERN = r"^data/(\d{4}-\d{2}-\d{2})/([^/]+)/(\d+)-h(\d+)\.parquet$"


def path_parts(path: Column) -> dict[str, Column]:
    """Date, category, hour and minute named by a lake file key."""
    return {
        "path_date": F.try_to_date(F.regexp_extract(path, PATH_PATTERN, 1), "yyyy-MM-dd"),
        "path_category": F.nullif(F.regexp_extract(path, PATH_PATTERN, 2), F.lit("")),
        "path_hour": F.nullif(F.regexp_extract(path, PATH_PATTERN, 3), F.lit("")).cast("int"),
        "path_minute": F.nullif(F.regexp_extract(path, PATH_PATTERN, 4), F.lit("")).cast("int"),
    }
