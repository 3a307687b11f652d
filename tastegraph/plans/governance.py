"""Governance jobs over a folder of tables: visibility, write audits, checks and purges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators import governance as G
from tastegraph.plans.loader import Tables
from tastegraph.plans.sql_fragments import WS_SQL as _WS
from tastegraph.sources.sinks import write_snapshot


def visible_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows each user may read under the row rules."""
    t = Tables(spark, base)
    return G.visible_rows(t.users("id"), t.swipes("id", "user_id"), t.matches(), t.messages("id", "match_id"))


def authorize_writes(spark: SparkSession, base: str) -> DataFrame:
    """Ownership audit of message sends and avatar paths."""
    t = Tables(spark, base)
    return G.authorize_writes(t("message_attempts"), t.matches("id", "user1_id", "user2_id"), t("profile_patches"))


def audit_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows that break declared keys, checks and references."""
    t = Tables(spark, base)
    return G.audit_constraints(t.users(), t.memes(), t.swipes(), t.matches(), t.messages())


def cascade_delete(spark: SparkSession, base: str) -> DataFrame:
    """Row counts removed and kept by purging accounts without an email."""
    t = Tables(spark, base)
    return G.purge_counts(G.purge_flags(t.users(), t.swipes(), t.matches(), t.messages()))


def run_cascade_delete(spark: SparkSession, base: str, out_base: str) -> DataFrame:
    """Write the four purged tables under ``out_base``; returns the counts."""
    t = Tables(spark, base)
    kept = G.cascade_delete(t.users(), t.swipes(), t.matches(), t.messages())
    for name, df in kept.items():
        write_snapshot(df, f"{out_base.rstrip('/')}/{name}.parquet")
    return G.purge_counts(G.purge_flags(t.users(), t.swipes(), t.matches(), t.messages()))


def run_erase_by_id(spark: SparkSession, base: str, requests: DataFrame, out_base: str | None = None) -> DataFrame:
    """Rows that deletion requests (table_name, id) remove, with all that depends on them.

    With ``out_base`` the five tables are also written there without those rows.
    """
    t = Tables(spark, base)
    flagged = G.erase_flags({n: t(n) for n in ("users", "memes", "swipes", "matches", "messages")}, requests)
    if out_base:
        for name, df in flagged.items():
            write_snapshot(df.where("not _removed").drop("_removed"), f"{out_base.rstrip('/')}/{name}.parquet")
    return G.removed_rows(flagged)


# DuckDB SQL stating what each job returns, over the tables registered as views under their names.

VISIBLE_ROWS_SQL = """WITH v AS (SELECT id FROM users WHERE id IS NOT NULL),
e AS (SELECT id AS match_id, user1_id AS viewer FROM matches UNION ALL SELECT id, user2_id FROM matches)
SELECT DISTINCT * FROM (
  SELECT id AS viewer_id, 'users' AS table_name, id AS row_id FROM v
  UNION ALL SELECT s.user_id, 'swipes', s.id FROM swipes s JOIN v ON v.id = s.user_id
  UNION ALL SELECT e.viewer, 'matches', e.match_id FROM e JOIN v ON v.id = e.viewer
  UNION ALL SELECT e.viewer, 'messages', g.id FROM messages g JOIN e ON e.match_id = g.match_id JOIN v ON v.id = e.viewer)"""

AUTHORIZE_WRITES_SQL = """SELECT 'message' AS kind, a.id AS request_id, a.sender_id AS actor_id,
  coalesce(a.match_id IS NOT NULL AND m.id IS NOT NULL AND (a.sender_id = m.user1_id OR a.sender_id = m.user2_id), false)
    AS allowed
FROM (SELECT DISTINCT ON (id) * FROM message_attempts) a LEFT JOIN matches m ON m.id = a.match_id
UNION ALL
SELECT 'avatar', id, user_id, coalesce(split_part(split_part(url, '/avatars/', 2), '/', 1) = user_id, false)
FROM (SELECT id, user_id,
             CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                       AND json_type(body::JSON, '$.avatar_url') = 'VARCHAR'
                  THEN json_extract_string(body, '$.avatar_url') END AS url
      FROM (SELECT DISTINCT ON (id) * FROM profile_patches))
WHERE contains(url, '/avatars/')"""

AUDIT_CONSTRAINTS_SQL = """SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, id AS row_id, 'not_null' AS rule FROM users
    WHERE id IS NULL OR email IS NULL OR gender IS NULL OR profile_completed IS NULL OR is_demo_profile IS NULL
       OR created_at IS NULL
  UNION ALL SELECT 'users', id, 'gender' FROM users WHERE gender NOT IN ('male', 'female', 'other')
  UNION ALL SELECT 'users', id, 'age' FROM users WHERE age < 18
  UNION ALL SELECT 'memes', id, 'not_null' FROM memes
    WHERE id IS NULL OR image_url IS NULL OR tags IS NULL OR category IS NULL OR created_at IS NULL
  UNION ALL SELECT 'swipes', id, 'not_null' FROM swipes
    WHERE id IS NULL OR user_id IS NULL OR meme_id IS NULL OR swipe_type IS NULL OR created_at IS NULL
  UNION ALL SELECT 'swipes', id, 'swipe_type' FROM swipes WHERE swipe_type NOT IN ('like', 'dislike')
  UNION ALL SELECT 'matches', id, 'not_null' FROM matches
    WHERE id IS NULL OR user1_id IS NULL OR user2_id IS NULL OR compatibility_score IS NULL OR created_at IS NULL
  UNION ALL SELECT 'matches', id, 'pair_order' FROM matches WHERE NOT (user1_id < user2_id)
  UNION ALL SELECT 'messages', id, 'not_null' FROM messages
    WHERE id IS NULL OR match_id IS NULL OR sender_id IS NULL OR content IS NULL OR created_at IS NULL
  UNION ALL SELECT 'users', id, 'unique_id' FROM users WHERE id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'memes', id, 'unique_id' FROM memes WHERE id IN (SELECT id FROM memes GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'swipes', id, 'unique_id' FROM swipes WHERE id IN (SELECT id FROM swipes GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'matches', id, 'unique_id' FROM matches WHERE id IN (SELECT id FROM matches GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'messages', id, 'unique_id' FROM messages
    WHERE id IN (SELECT id FROM messages GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'swipes', id, 'unique_pair' FROM swipes WHERE (user_id, meme_id) IN (
    SELECT (user_id, meme_id) FROM swipes WHERE user_id IS NOT NULL AND meme_id IS NOT NULL
    GROUP BY user_id, meme_id HAVING count(*) > 1)
  UNION ALL SELECT 'swipes', id, 'fk_user' FROM swipes WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'swipes', id, 'fk_meme' FROM swipes WHERE meme_id IS NOT NULL AND meme_id NOT IN (SELECT id FROM memes WHERE id IS NOT NULL)
  UNION ALL SELECT 'matches', id, 'unique_pair' FROM matches WHERE (user1_id, user2_id) IN (
    SELECT (user1_id, user2_id) FROM matches WHERE user1_id IS NOT NULL AND user2_id IS NOT NULL
    GROUP BY user1_id, user2_id HAVING count(*) > 1)
  UNION ALL SELECT 'matches', id, 'fk_user' FROM matches
    WHERE (user1_id IS NOT NULL AND user1_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
       OR (user2_id IS NOT NULL AND user2_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
  UNION ALL SELECT 'messages', id, 'fk_match' FROM messages
    WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT id FROM matches WHERE id IS NOT NULL)
  UNION ALL SELECT 'messages', id, 'fk_user' FROM messages
    WHERE sender_id IS NOT NULL AND sender_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))"""

CASCADE_DELETE_SQL = f"""WITH gone AS (SELECT id FROM users WHERE coalesce(trim(email, {_WS}), '') = ''),
ku AS (SELECT * FROM users WHERE id NOT IN (SELECT id FROM gone) OR id IS NULL),
ks AS (SELECT * FROM swipes WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM gone)),
km AS (SELECT * FROM matches WHERE (user1_id IS NULL OR user1_id NOT IN (SELECT id FROM gone))
                              AND (user2_id IS NULL OR user2_id NOT IN (SELECT id FROM gone))),
rm AS (SELECT id FROM matches WHERE id NOT IN (SELECT id FROM km WHERE id IS NOT NULL)),
kg AS (SELECT * FROM messages WHERE (match_id IS NULL OR match_id NOT IN (SELECT id FROM rm WHERE id IS NOT NULL))
                               AND (sender_id IS NULL OR sender_id NOT IN (SELECT id FROM gone)))
SELECT 'users' AS table_name, (SELECT count(*) FROM users) - (SELECT count(*) FROM ku) AS removed, (SELECT count(*) FROM ku) AS kept
UNION ALL SELECT 'swipes', (SELECT count(*) FROM swipes) - (SELECT count(*) FROM ks), (SELECT count(*) FROM ks)
UNION ALL SELECT 'matches', (SELECT count(*) FROM matches) - (SELECT count(*) FROM km), (SELECT count(*) FROM km)
UNION ALL SELECT 'messages', (SELECT count(*) FROM messages) - (SELECT count(*) FROM kg), (SELECT count(*) FROM kg)"""
