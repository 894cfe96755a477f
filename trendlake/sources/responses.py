"""Landed API responses: reading them and parsing their bodies against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake import schemas
from trendlake.functions.time import parse_utc, to_local

LIST_START = r"^\s*\["
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing table of responses stored as Parquet, with its declared schema."""
    return spark.read.schema(schemas.RESPONSES).parquet(path)


def _enclosed(body: Column) -> Column:
    return F.concat(F.lit("["), body, F.lit("]"))


def _only(elements: Column) -> Column:
    """The element of a list that has exactly one; else null."""
    return F.when(F.size(elements) == 1, F.get(elements, 0))


def with_first_element(responses: DataFrame, keep_unparsed: bool = True) -> DataFrame:
    """Add the first list element's fields as columns, parsing each body exactly once.

    The element comes out of a generator, which Catalyst never inlines into
    later filters, so the JSON is not parsed again for each predicate. Adds
    `as_of_text`, `created_at`, `locations` and `trends`; with
    `keep_unparsed` false, responses without a first element are dropped.
    """
    # Inside a list of its own nothing may follow the body, so joined bodies and trailing text are rejected.
    body = F.when(F.col("body").rlike(LIST_START), _enclosed(F.col("body")))
    whole = _only(F.from_json(body, T.ArrayType(schemas.PAYLOAD), STRICT))
    # A later element of another type spoils the typed list; then the first is parsed from its own text.
    texts = _only(F.from_json(body, "array<array<string>>", STRICT))
    first = F.from_json(F.get(texts, 0), schemas.PAYLOAD.elementType, STRICT)
    parsed = F.slice(F.coalesce(whole, F.when(F.size(texts) > 0, F.array(first))), 1, 1)
    generate = F.inline_outer if keep_unparsed else F.inline
    return responses.select("*", generate(parsed)).withColumnRenamed("as_of", "as_of_text")


def trend_count(trends: Column) -> Column:
    """Length of a trends list, null when the list is missing."""
    return F.when(trends.isNotNull(), F.size(trends))


def scan_payloads(responses: DataFrame) -> DataFrame:
    """One row per landed response: the first element's `as_of` text and trend count."""
    return with_first_element(responses).select(
        "response_id", "place_id", "landed_at", "as_of_text", trend_count(F.col("trends")).alias("trend_count")
    )


def local_timestamps(responses: DataFrame, tz: str) -> DataFrame:
    """Each response with an `as_of` text: the parsed instant and its local wall-clock time."""
    return (
        with_first_element(responses)
        .select("response_id", "as_of_text")
        .where(F.col("as_of_text").isNotNull())
        .withColumn("as_of", parse_utc(F.col("as_of_text")))
        .withColumn("local_time", to_local(F.col("as_of"), tz))
    )


def _is_valid(as_of: Column, trends: Column) -> Column:
    return as_of.isNotNull() & F.coalesce(F.size(trends) > 0, F.lit(False))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Every response with `as_of` (instant), `trends` and `valid`.

    A response is valid when its body is a list whose first element has an
    ISO-8601 `as_of` with a zone and a non-empty `trends` list.
    """
    parsed = with_first_element(responses).drop("created_at", "locations")
    parsed = parsed.withColumn("as_of", parse_utc(F.col("as_of_text"))).drop("as_of_text")
    return parsed.withColumn("valid", _is_valid(F.col("as_of"), F.col("trends")))


def valid_only(responses: DataFrame) -> DataFrame:
    """Only the valid responses, with `as_of` and `trends`; invalid bodies are skipped, never raised."""
    parsed = with_first_element(responses, keep_unparsed=False).drop("created_at", "locations")
    parsed = parsed.withColumn("as_of", parse_utc(F.col("as_of_text"))).drop("as_of_text")
    return parsed.where(_is_valid(F.col("as_of"), F.col("trends")))


def quarantine(responses: DataFrame) -> DataFrame:
    """Every response the ingest skips, with the first reason that applies.

    Reasons, in order: `null_body`, `not_json`, `no_payload` (not a list or an
    empty list), `bad_as_of`, `no_trends`.
    """
    body = F.col("body")
    invalid = with_first_element(responses).where(
        ~F.coalesce(_is_valid(parse_utc(F.col("as_of_text")), F.col("trends")), F.lit(False))
    )
    # Only skipped bodies reach these checks, so valid ones are parsed once.
    reason = (
        F.when(body.isNull(), "null_body")
        .when(~F.coalesce(F.size(F.from_json(_enclosed(body), "array<string>", STRICT)) == 1, F.lit(False)), "not_json")
        .when(~body.rlike(LIST_START) | F.coalesce(F.json_array_length(body) == 0, F.lit(True)), "no_payload")
        .when(parse_utc(F.col("as_of_text")).isNull(), "bad_as_of")
        .otherwise("no_trends")
    )
    return invalid.select("response_id", "place_id", "landed_at", "http_status", reason.alias("reason"))
