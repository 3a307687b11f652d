"""Typed scans of the application's tables.

Every table is read with its declared schema (no inference), so a scan only
touches the columns a job selects and Parquet filters reach the reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VECTOR = T.MapType(T.StringType(), T.DoubleType())

USERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("personality_vector", VECTOR),
    T.StructField("avatar_url", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("profile_completed", T.BooleanType()),
    T.StructField("is_demo_profile", T.BooleanType()),
    T.StructField("archetype", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

MEMES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SWIPES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("meme_id", T.StringType()),
    T.StructField("swipe_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

MATCHES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user1_id", T.StringType()),
    T.StructField("user2_id", T.StringType()),
    T.StructField("compatibility_score", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

MESSAGES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("sender_id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

_IMAGE = T.StructType([
    T.StructField("source", T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ])),
])

POST = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("url_overridden_by_dest", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("preview", T.StructType([T.StructField("images", T.ArrayType(_IMAGE))])),
])

LISTINGS = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("after", T.StringType()),
        T.StructField("dist", T.IntegerType()),
        T.StructField("children", T.ArrayType(T.StructType([
            T.StructField("kind", T.StringType()),
            T.StructField("data", POST),
        ]))),
    ])),
])

# Pages landed as raw text: the JSON object with a page's kind and data.
JSON_PAGES = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PROFILE_PATCHES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

POOL_PROFILES = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("avatar_url", T.StringType()),
    T.StructField("personality_vector", VECTOR),
    T.StructField("updated_at", T.TimestampType()),
])

SIGNUPS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("raw_user_meta_data", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TYPING_EVENTS = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

SCHEMAS = {
    "users": USERS,
    "memes": MEMES,
    "swipes": SWIPES,
    "swipe_attempts": SWIPES,
    "matches": MATCHES,
    "messages": MESSAGES,
    "message_attempts": MESSAGES,
    "listings": LISTINGS,
    "profile_patches": PROFILE_PATCHES,
    "pool_profiles": POOL_PROFILES,
    "signups": SIGNUPS,
    "typing_events": TYPING_EVENTS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base`` (one Parquet dataset each)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table with its declared schema, optionally projecting columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def scan_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None,
               where: Column | None = None) -> DataFrame:
    """Typed scan with a projection and a predicate pushed to the Parquet reader."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


def empty_vector() -> Column:
    """An empty tag-to-weight map."""
    return F.create_map().cast(VECTOR)
