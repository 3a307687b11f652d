"""DuckDB SQL pieces shared by the SQL statements of several jobs.

Each job's SQL states, independently of the Spark code, what the
job returns; the tests run it with DuckDB over the same tables and compare.
"""

# Unicode white space and line terminators, as DuckDB trim characters.
WS_SQL = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)"
          "||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)"
          "||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)")

# Cleaned tag list per item: (meme_id, tags).
TAG_LISTS_CTE = f"""tag_lists AS (
  SELECT id AS meme_id,
         coalesce(list_filter([lower(trim(e->>'$', {WS_SQL})) FOR e IN json_extract(a, '$[*]')
                               IF json_type(e) = 'VARCHAR'], lambda x: x <> ''), []) AS tags
  FROM (SELECT id, CASE WHEN json_type(j) = 'VARCHAR' THEN try_cast(j->>'$' AS JSON) ELSE j END AS a
        FROM (SELECT id, try_cast(tags AS JSON) AS j FROM memes))
  WHERE json_type(a) = 'ARRAY')"""

# One row per kept tag occurrence: (meme_id, pos, tag).
ITEM_TAGS_CTE = TAG_LISTS_CTE + """,
item_tags AS (
  SELECT meme_id, CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS pos, unnest(tags) AS tag
  FROM tag_lists)"""

# Tag counts and raw hundredths per (user, tag) over all stored swipes.
TAG_COUNTS_CTE = ITEM_TAGS_CTE + """,
tag_counts AS (
  SELECT s.user_id, t.tag,
         CAST(count(*) FILTER (WHERE s.swipe_type = 'like') AS BIGINT) AS likes,
         CAST(count(*) FILTER (WHERE s.swipe_type = 'dislike') AS BIGINT) AS dislikes
  FROM swipes s JOIN item_tags t ON s.meme_id = t.meme_id
  WHERE s.swipe_type IN ('like', 'dislike')
  GROUP BY s.user_id, t.tag),
weights AS (
  SELECT user_id, tag, likes, dislikes,
         greatest(0.0, least(1.0, CAST(100 * likes - 35 * dislikes - min(100 * likes - 35 * dislikes) OVER u AS DOUBLE)
           / CAST(CASE WHEN max(100 * likes - 35 * dislikes) OVER u = min(100 * likes - 35 * dislikes) OVER u THEN 1
                  ELSE max(100 * likes - 35 * dislikes) OVER u - min(100 * likes - 35 * dislikes) OVER u END AS DOUBLE)))
         AS weight
  FROM tag_counts WINDOW u AS (PARTITION BY user_id))"""


def archetype_sql(w: str) -> str:
    """CASE expression giving the archetype id from a weight lookup ``w(tag)``.

    ``w`` is a format string with ``{t}`` for the tag name, yielding a double
    (0 when missing). The caller handles the empty vector.
    """
    d, wh, sa, ga, an, ani, po = (w.format(t=t) for t in (
        "dark_humor", "wholesome", "sarcasm", "gaming", "animals", "anime", "politics"))
    chaos = f"(({d} + {sa} + {ga}) / 3.0)"
    soft = f"(({wh} + {sa}) / 2.0)"
    lean = f"(({wh} + {an} + {ani}) / 3.0)"
    g = f"({chaos} + {po} * CAST(0.2 AS DOUBLE))"
    lo = soft
    wi = f"({d} + {sa} * CAST(0.5 AS DOUBLE))"
    be = lean
    return f"""CASE
      WHEN {lean} >= 0.45 AND {wh} >= {d} AND {wh} >= {sa} * CAST(0.9 AS DOUBLE) THEN 'wholesome_bean'
      WHEN {d} >= 0.5 AND {d} >= {wh} AND {d} >= {sa} * CAST(0.85 AS DOUBLE) THEN 'dark_humor_wizard'
      WHEN {chaos} >= 0.42 AND ({ga} > 0.35 OR {po} > 0.35 OR {d} > 0.4) THEN 'chaos_goblin'
      WHEN {soft} >= 0.38 AND {wh} > 0.25 AND {sa} > 0.25 THEN 'soft_meme_lord'
      WHEN {g} >= {lo} AND {g} >= {wi} AND {g} >= {be} THEN 'chaos_goblin'
      WHEN {lo} >= {wi} AND {lo} >= {be} THEN 'soft_meme_lord'
      WHEN {wi} >= {be} THEN 'dark_humor_wizard'
      ELSE 'wholesome_bean' END"""


# Named archetype inputs per user from the ``weights`` CTE (0 when missing).
ARCH_INPUTS_CTE = """arch_inputs AS (
  SELECT user_id,
         coalesce(max(weight) FILTER (WHERE tag = 'dark_humor'), 0.0) AS dark_humor,
         coalesce(max(weight) FILTER (WHERE tag = 'wholesome'), 0.0) AS wholesome,
         coalesce(max(weight) FILTER (WHERE tag = 'sarcasm'), 0.0) AS sarcasm,
         coalesce(max(weight) FILTER (WHERE tag = 'gaming'), 0.0) AS gaming,
         coalesce(max(weight) FILTER (WHERE tag = 'animals'), 0.0) AS animals,
         coalesce(max(weight) FILTER (WHERE tag = 'anime'), 0.0) AS anime,
         coalesce(max(weight) FILTER (WHERE tag = 'politics'), 0.0) AS politics
  FROM weights GROUP BY user_id)"""

TITLE_SQL = """CASE {a} WHEN 'chaos_goblin' THEN 'Chaos Goblin' WHEN 'soft_meme_lord' THEN 'Soft Meme Lord'
  WHEN 'dark_humor_wizard' THEN 'Dark Humor Wizard' WHEN 'wholesome_bean' THEN 'Wholesome Bean' END"""
