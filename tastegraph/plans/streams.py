"""Streaming jobs run over a folder of tables until they have caught up.

Each function streams the landed request table under ``base`` through its
streaming job (available-now trigger), with state and sinks in a new folder
under the shared checkpoint folder, and returns the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators.messaging import open_chats
from tastegraph.plans.loader import Tables
from tastegraph.plans.messaging import RECORD_MESSAGES_SQL
from tastegraph.session import work_dir
from tastegraph.sources.sinks import written
from tastegraph.sources.tables import table_path
from tastegraph.streaming import catalog as SC
from tastegraph.streaming import messages as SM
from tastegraph.streaming import profiles as SP
from tastegraph.streaming import swipes as SS
from tastegraph.streaming import typing as ST
from tastegraph.streaming.common import run_until_caught_up


def stream_moderation(spark: SparkSession, base: str) -> DataFrame:
    """Route streamed message requests to accepted and quarantined sinks; returns every routed request."""
    out = work_dir(spark, "stream_moderation")
    t = Tables(spark, base)
    run_until_caught_up(SM.start_moderation(spark, table_path(base, "message_attempts"), t.matches(), out))
    return SM.moderation_result(spark, out)


def stream_threads(spark: SparkSession, base: str) -> DataFrame:
    """Follow accepted message inserts on top of the stored messages; returns the threads."""
    out = work_dir(spark, "stream_threads")
    t = Tables(spark, base)
    stored, matches = t.messages(), t.matches()
    run_until_caught_up(SM.start_inserts(spark, table_path(base, "message_attempts"), matches, stored, out))
    return SM.threads_result(spark, out, stored, matches)


def stream_open_chats(spark: SparkSession, base: str) -> DataFrame:
    """Live threads of the chats that people have open, told by their typing signals."""
    out = work_dir(spark, "stream_open_chats")
    t = Tables(spark, base)
    stored, matches = t.messages(), t.matches()
    chats = written(open_chats(t("typing_events", "match_id", "user_id"), matches), "open-chats")
    run_until_caught_up(SM.start_open_chats(spark, table_path(base, "message_attempts"), chats, matches, stored, out))
    return SM.open_chats_result(spark, out, chats, stored, matches)


def stream_inbox(spark: SparkSession, base: str) -> DataFrame:
    """Keep every match's last message current as inserts stream in; returns the last messages."""
    out = work_dir(spark, "stream_inbox")
    t = Tables(spark, base)
    stored, matches = t.messages(), t.matches()
    run_until_caught_up(SM.start_inbox(spark, table_path(base, "message_attempts"), matches, stored, out))
    return SM.inbox_result(spark, out, stored)


def typing_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Typing intervals per match and user from streamed typing signals."""
    out = work_dir(spark, "typing_sessions")
    run_until_caught_up(ST.start_typing_sessions(spark, table_path(base, "typing_events"), out))
    return ST.sessions_result(spark, out)


def stream_swipe_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Accept streamed swipe requests, first arrival per pair winning; returns every request's status."""
    out = work_dir(spark, "stream_swipe_ingest")
    t = Tables(spark, base)
    run_until_caught_up(SS.start_swipe_ingest(spark, table_path(base, "swipe_attempts"), t.swipes(), t.users("id"),
                                              t.memes("id"), out))
    return SS.swipe_ingest_result(spark, out)


def stream_swipe_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running swipe count and milestone per user as requests stream in."""
    out = work_dir(spark, "stream_swipe_counts")
    t = Tables(spark, base)
    run_until_caught_up(SS.start_swipe_counts(spark, table_path(base, "swipe_attempts"), t.swipes(), t.users("id"),
                                              t.memes("id"), out))
    return SS.swipe_counts_result(spark, out, t.swipes("user_id"), t.users("id"))


def stream_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Count-triggered profile refresh over streamed swipe requests; returns the matches it added."""
    out = work_dir(spark, "stream_profiles")
    t = Tables(spark, base)
    run_until_caught_up(SS.start_profiles(spark, table_path(base, "swipe_attempts"), t.swipes(), t.users(),
                                          t.memes("id", "tags"), t.matches(), out))
    return SS.profiles_result(spark, out)


def stream_listing_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest landed feed pages as they arrive; returns the appended catalogue rows."""
    out = work_dir(spark, "stream_listing_ingest")
    run_until_caught_up(SC.start_listing_ingest(spark, table_path(base, "listings"), out))
    return SC.listing_ingest_result(spark, out)


def stream_signups(spark: SparkSession, base: str) -> DataFrame:
    """Provision profiles for streamed signups; returns each signup id's status."""
    out = work_dir(spark, "stream_signups")
    t = Tables(spark, base)
    run_until_caught_up(SP.start_signups(spark, table_path(base, "signups"), t.users("id"), out))
    return SP.signups_result(spark, out)


STREAM_OPEN_CHATS_SQL = f"""WITH asked AS ({RECORD_MESSAGES_SQL}),
e AS (SELECT id AS match_id, unnest([user1_id, user2_id]) AS viewer_id FROM matches),
chats AS (SELECT DISTINCT e.viewer_id, e.match_id FROM typing_events t JOIN e ON e.match_id = t.match_id AND e.viewer_id = t.user_id),
m AS (SELECT id, match_id, sender_id, content, created_at FROM messages UNION ALL
      SELECT id, match_id, sender_id, content, created_at FROM asked WHERE status = 'accepted' AND id NOT IN (SELECT id FROM messages)),
o AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY created_at, id) AS pos FROM m)
SELECT c.viewer_id, c.match_id, o.pos, o.id AS message_id, o.sender_id, o.content, o.sender_id = c.viewer_id AS mine
FROM chats c JOIN o ON o.match_id = c.match_id"""
