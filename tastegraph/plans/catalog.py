"""Catalogue jobs over a folder of tables: landed pages, tagging, ingest, duplicates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators import catalog as C
from tastegraph.plans.loader import Tables
from tastegraph.sources.sinks import append_rows, write_snapshot, written
from tastegraph.sources.tables import JSON_PAGES, MEMES


def read_listings(spark: SparkSession, base: str) -> DataFrame:
    """One row per post of the landed feed pages."""
    return C.read_listings(Tables(spark, base)("listings"))


def image_posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts with an accepted https image URL."""
    return C.image_posts(C.read_listings(Tables(spark, base)("listings")))


def tag_posts(spark: SparkSession, base: str) -> DataFrame:
    """Image posts with keyword, fallback and community tags."""
    return C.tag_posts(C.read_listings(Tables(spark, base)("listings")))


def ingest_listings(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Catalogue rows the ingest of all landed pages appends; ids are fresh unless ``run_id`` repeats."""
    return C.ingest_rows(Tables(spark, base)("listings"), run_id or uuid.uuid4().hex)


def run_ingest(spark: SparkSession, listings_base: str, memes_path: str, run_id: str | None = None,
               dedupe_urls: bool = False) -> DataFrame:
    """Ingest landed pages into the catalogue at ``memes_path``; returns the report.

    Appends one row per image post occurrence (or, with ``dedupe_urls``, one
    row per image URL the catalogue does not hold yet). The new rows are first
    written to the shared work folder and counted there, so the report holds
    what was found and what was appended.
    """
    return _append_items(ingest_listings(spark, listings_base, run_id), memes_path, dedupe_urls)


def _append_items(rows: DataFrame, memes_path: str, dedupe_urls: bool = False) -> DataFrame:
    spark = rows.sparkSession
    attempted = rows.count()
    if dedupe_urls:
        rows = C.new_urls_only(rows, spark.read.schema(MEMES).parquet(memes_path))
    new = written(C.as_catalogue_rows(rows), "ingest")
    inserted = new.count()
    append_rows(new, memes_path)
    return spark.createDataFrame([(attempted, inserted)], "attempted long, inserted long")


def run_ingest_json_pages(spark: SparkSession, pages_path: str, memes_path: str, damaged_path: str,
                          run_id: str | None = None, dedupe_urls: bool = False) -> DataFrame:
    """Ingest pages landed as JSON text (fetched_at, body) into the catalogue; returns the report.

    Damaged pages are set aside at ``damaged_path`` with their text and stop no other page.
    The report holds the posts found, the rows appended and the damaged pages.
    """
    pages = C.parse_pages(spark.read.schema(JSON_PAGES).parquet(pages_path))
    write_snapshot(pages.where("damaged").select("fetched_at", "body"), damaged_path)
    damaged = spark.read.schema(JSON_PAGES).parquet(damaged_path).count()
    report = _append_items(C.ingest_rows(pages.where("not damaged"), run_id or uuid.uuid4().hex), memes_path, dedupe_urls)
    return report.withColumn("damaged_pages", F.lit(damaged).cast("long"))


def duplicate_images(spark: SparkSession, base: str) -> DataFrame:
    """Image URLs stored more than once and the copy to keep."""
    return C.duplicate_images(Tables(spark, base).memes("id", "image_url", "tags", "created_at"))


def merge_items(spark: SparkSession, base: str) -> DataFrame:
    """Swipes that move or go when items stored several times under one image URL are merged."""
    t = Tables(spark, base)
    return C.merge_items(t.memes("id", "image_url", "tags", "created_at"), t.swipes())[1]


def run_merge_items(spark: SparkSession, base: str, out_base: str) -> DataFrame:
    """Write the next items and swipes tables under ``out_base``; returns the changed swipes."""
    t = Tables(spark, base)
    memes, swipes = t.memes(), t.swipes()
    copies, changes = C.merge_items(memes, swipes)
    changes = written(changes, "merged-swipes")
    gone = copies.where("meme_id <> kept_id").select(F.col("meme_id").alias("id"))
    write_snapshot(memes.join(gone, "id", "left_anti").select(memes.columns), f"{out_base}/memes.parquet")
    new = changes.select(F.col("swipe_id").alias("id"), F.col("meme_id").alias("kept_id"), "action")
    after = swipes.join(new, "id", "left").where("action is null or action = 'moved'")
    write_snapshot(after.withColumn("meme_id", F.coalesce("kept_id", "meme_id")).select(swipes.columns), f"{out_base}/swipes.parquet")
    return changes


# DuckDB SQL stating what each job returns, over the tables registered as views under their names.
READ_LISTINGS_SQL = """SELECT fetched_at, CAST(pos - 1 AS INTEGER) AS pos, c.data.name AS name, c.data.title AS title,
       c.data.subreddit AS subreddit, c.data.url_overridden_by_dest AS direct_url,
       c.data.preview.images[1].source.url AS preview_url
FROM (SELECT fetched_at, unnest(data.children) AS c, generate_subscripts(data.children, 1) AS pos FROM listings)
WHERE c.data IS NOT NULL"""

_IMAGE_POSTS_CTE = f"""posts AS ({READ_LISTINGS_SQL}),
image_posts AS (
  SELECT * FROM (
    SELECT fetched_at, pos, name, title, subreddit,
           CASE WHEN coalesce(direct_url, '') <> '' THEN direct_url ELSE replace(preview_url, '&amp;', '&') END AS image_url
    FROM posts)
  WHERE lower(left(image_url, 8)) = 'https://'
    AND (regexp_matches(image_url, '(?i)\\.(png|jpg|jpeg|gif|webp)$') OR contains(image_url, 'i.redd.it')))"""

IMAGE_POSTS_SQL = f"WITH {_IMAGE_POSTS_CTE} SELECT fetched_at, pos, name, title, subreddit, image_url FROM image_posts"

_KW = (("wholesome", ("wholesome", "heart", "love", "dog", "cat")), ("dark_humor", ("dark", "cursed", "edgy")),
       ("sarcasm", ("sarcasm", "irony", "satire")), ("politics", ("politic", "news", "world")),
       ("gaming", ("gaming", "gamer", "minecraft", "valorant")), ("anime", ("anime", "manga", "weeb")))
_HITS = ", ".join(
    "CASE WHEN " + " OR ".join(f"contains(lower(coalesce(title, '')), '{k}')" for k in kws) + f" THEN '{tag}' END"
    for tag, kws in _KW)

TAG_POSTS_SQL = f"""WITH {_IMAGE_POSTS_CTE},
b AS (SELECT *, list_filter([{_HITS}], lambda x: x IS NOT NULL) AS base,
             CASE WHEN subreddit IS NULL OR subreddit = '' THEN 'reddit'
                  ELSE regexp_replace(lower(subreddit), '[^a-z0-9_]', '_', 'g') END AS comm
      FROM image_posts),
c AS (SELECT *, CASE WHEN len(base) = 0 THEN ['general'] ELSE base END AS base2 FROM b)
SELECT fetched_at, pos, name, image_url,
       CASE WHEN list_contains(base2, comm) THEN base2 ELSE list_append(base2, comm) END AS tags
FROM c"""

DUPLICATE_IMAGES_SQL = """SELECT image_url, CAST(count(*) AS BIGINT) AS copies, first(id ORDER BY created_at, id) AS keep_id,
       count(DISTINCT coalesce(tags, chr(0) || 'null')) > 1 AS tags_differ
FROM memes GROUP BY image_url HAVING count(*) > 1"""


def run_ingest_curated(spark: SparkSession, uploads: DataFrame, memes_path: str, run_id: str | None = None) -> DataFrame:
    """Validate curated uploads and append the accepted ones to the catalogue at ``memes_path``.

    ``uploads`` has (id, url, tags_csv, category, created_at). Returns every
    upload's validation; accepted rows get ids hashed from the upload id.
    """
    validated = C.validate_uploads(uploads.drop("created_at")).join(
        uploads.select("id", "created_at"), "id", "left")
    append_rows(C.accepted_uploads_as_items(validated, "created_at", run_id or uuid.uuid4().hex), memes_path)
    return validated.drop("created_at")


MERGE_ITEMS_SQL = """WITH c AS (
  SELECT id AS meme_id, first_value(id) OVER (PARTITION BY image_url ORDER BY created_at, id) AS kept_id,
         count(*) OVER (PARTITION BY image_url) AS copies FROM memes),
s AS (SELECT s.id, s.user_id, s.meme_id, c.kept_id,
             row_number() OVER (PARTITION BY s.user_id, c.kept_id ORDER BY s.created_at, s.id) AS r
      FROM swipes s JOIN c ON c.meme_id = s.meme_id WHERE c.copies > 1)
SELECT id AS swipe_id, user_id, kept_id AS meme_id, CASE WHEN r > 1 THEN 'removed' ELSE 'moved' END AS action
FROM s WHERE r > 1 OR meme_id <> kept_id"""
