"""Messages: moderation, accepted and quarantined requests, threads and inboxes.

Message requests are checked in order: a match id must be given, the text
must pass moderation, and the sender must be one of the match's two users.
Inbox threads are ordered by match time, not by last message; 'unread' only
means that the peer sent the last message (there are no read receipts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.config import DEFAULT, Config
from tastegraph.functions.moderation import moderation_reason
from tastegraph.functions.text import utc_day, utrim
from tastegraph.operators.matching import match_edges
from tastegraph.operators.ordering import running_ordinal


def distinct_requests(attempts: DataFrame) -> DataFrame:
    """One row per request id (rows equal in id are copies of one request)."""
    return attempts.dropDuplicates(["id"])


def moderate_messages(attempts: DataFrame) -> DataFrame:
    """(id, ok, reason) for every distinct request."""
    r = moderation_reason("content")
    return distinct_requests(attempts).select("id", r.isNull().alias("ok"), r.alias("reason"))


def message_status(attempts: DataFrame, matches: DataFrame) -> DataFrame:
    """Status of each message request without deduplication (stream-safe).

    Columns id, match_id, sender_id, status, reason, content, created_at;
    content is the trimmed text for accepted rows, else null.
    """
    m = matches.select(F.col("id").alias("match_id"), "user1_id", "user2_id")
    j = attempts.join(m, "match_id", "left")
    reason = moderation_reason("content")
    participant = (F.col("sender_id") == F.col("user1_id")) | (F.col("sender_id") == F.col("user2_id"))
    status = (F.when(F.col("match_id").isNull(), "missing_match")
              .when(reason.isNotNull(), "blocked")
              .when(F.col("user1_id").isNull() | ~F.coalesce(participant, F.lit(False)), "forbidden")
              .otherwise("accepted"))
    j = j.withColumn("status", status)
    return j.select("id", "match_id", "sender_id", "status",
                    F.when(F.col("status") == "blocked", reason).alias("reason"),
                    F.when(F.col("status") == "accepted", utrim("content")).alias("content"),
                    "created_at")


def record_messages(attempts: DataFrame, matches: DataFrame) -> DataFrame:
    """Status of every distinct message request."""
    return message_status(distinct_requests(attempts), matches)


def accepted_messages(statuses: DataFrame) -> DataFrame:
    """Accepted requests in the messages table layout."""
    return statuses.where(F.col("status") == "accepted").select(
        "id", "match_id", "sender_id", "content", "created_at")


def last_messages(messages: DataFrame) -> DataFrame:
    """(match_id, message_id, sender_id, content, created_at): latest per match, ties larger id.

    A grouped max is combined map-side, so a match with many messages costs
    one row per task in the shuffle.
    """
    pick = F.max_by(F.struct(F.col("id").alias("message_id"), "sender_id", "content", "created_at"),
                    F.struct("created_at", "id"))
    return messages.groupBy("match_id").agg(pick.alias("m")).select("match_id", "m.*")


def threads(messages: DataFrame, matches: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Each participant's view of each match's messages, oldest first, marking their own."""
    o = running_ordinal(messages.select("id", "match_id", "sender_id", "content", "created_at"),
                        ["match_id"], "created_at", "id", "pos", cfg.ordinal_bucket)
    viewers = match_edges(matches).select("match_id", F.col("user_id").alias("viewer_id"))
    j = o.join(viewers, "match_id")
    return j.select("viewer_id", "match_id", "pos", F.col("id").alias("message_id"), "sender_id", "content",
                    (F.col("sender_id") == F.col("viewer_id")).alias("mine"))


def open_chats(typing: DataFrame, matches: DataFrame) -> DataFrame:
    """(viewer_id, match_id) of the chats in which one of the match's two users typed."""
    return (typing.select("match_id", F.col("user_id").alias("viewer_id")).distinct()
            .join(match_edges(matches).select("match_id", F.col("user_id").alias("viewer_id")), ["match_id", "viewer_id"], "left_semi")
            .select("viewer_id", "match_id"))


def match_list(matches: DataFrame, users: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Each user's matches, newest first, with the peer's profile fields."""
    e = running_ordinal(match_edges(matches), ["user_id"], "created_at", "match_id", "pos",
                        cfg.ordinal_bucket, descending=True)
    p = users.select(F.col("id").alias("peer_id"), F.col("email").alias("_e"), F.col("display_name").alias("_d"),
                     F.col("avatar_url").alias("_a"), F.col("age").alias("_g"), F.col("is_demo_profile").alias("_p"))
    j = e.join(p, "peer_id", "left")
    return j.select("user_id", "pos", "match_id", "peer_id", "compatibility_score", "created_at",
                    F.coalesce("_e", F.lit("")).alias("peer_email"), F.col("_d").alias("peer_display_name"),
                    F.col("_a").alias("peer_avatar_url"), F.col("_g").alias("peer_age"),
                    F.coalesce("_p", F.lit(False)).alias("peer_is_demo"))


def inbox(matches: DataFrame, users: DataFrame, messages: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Each user's threads in match order with the last message, unread flag and preview."""
    ml = match_list(matches, users, cfg).select("user_id", "pos", "match_id", "peer_id", "peer_display_name")
    last = last_messages(messages).select("match_id", F.col("message_id").alias("last_message_id"),
                                          F.col("sender_id").alias("_s"), F.col("content").alias("last_content"),
                                          F.col("created_at").alias("last_at"))
    j = ml.join(last, "match_id", "left")
    has = F.col("last_message_id").isNotNull()
    mine = F.when(has, F.col("_s") == F.col("user_id"))
    return j.select("user_id", "pos", "match_id", "peer_id", "peer_display_name", "last_message_id",
                    "last_content", "last_at", mine.alias("mine"),
                    F.coalesce(F.col("_s") == F.col("peer_id"), F.lit(False)).alias("unread"),
                    F.when(mine, F.concat(F.lit("You: "), F.col("last_content")))
                    .otherwise(F.col("last_content")).alias("preview"))


def inbox_counters(users: DataFrame, matches: DataFrame, messages: DataFrame) -> DataFrame:
    """(user_id, unread, pending): threads awaiting a reply and threads with no message."""
    last = last_messages(messages).select("match_id", F.col("sender_id").alias("_s"))
    e = match_edges(matches).select("match_id", "user_id", "peer_id").join(last, "match_id", "left")
    c = e.groupBy("user_id").agg(F.count_if(F.col("_s") == F.col("peer_id")).alias("unread"),
                                 F.count_if(F.col("_s").isNull()).alias("pending"))
    u = users.select(F.col("id").alias("user_id"))
    return u.join(c, "user_id", "left").select(
        "user_id", F.coalesce("unread", F.lit(0)).cast("long").alias("unread"),
        F.coalesce("pending", F.lit(0)).cast("long").alias("pending"))


def moderation_report(attempts: DataFrame) -> DataFrame:
    """(day, reason, attempts): daily counts of distinct requests by outcome ('ok' passes)."""
    d = distinct_requests(attempts).select(utc_day("created_at").alias("day"),
                                           F.coalesce(moderation_reason("content"), F.lit("ok")).alias("reason"))
    return d.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("attempts"))


def reply_latency(matches: DataFrame, messages: DataFrame) -> DataFrame:
    """Per match: first participant message and the first later reply from the other side."""
    m = matches.select(F.col("id").alias("match_id"), "user1_id", "user2_id")
    msgs = messages.join(m, "match_id").where(
        (F.col("sender_id") == F.col("user1_id")) | (F.col("sender_id") == F.col("user2_id")))
    first = msgs.groupBy("match_id").agg(
        F.min_by(F.struct("sender_id", "created_at", "id"), F.struct("created_at", "id")).alias("f"))
    first = first.select("match_id", F.col("f.sender_id").alias("first_sender_id"),
                         F.col("f.created_at").alias("first_at"), F.col("f.id").alias("_fid"))
    later = msgs.join(first, "match_id").where(
        (F.col("sender_id") != F.col("first_sender_id"))
        & ((F.col("created_at") > F.col("first_at"))
           | ((F.col("created_at") == F.col("first_at")) & (F.col("id") > F.col("_fid")))))
    reply = later.groupBy("match_id").agg(F.min("created_at").alias("reply_at"))
    j = first.join(reply, "match_id", "left")
    secs = (F.unix_micros("reply_at") - F.unix_micros("first_at")) / F.lit(1_000_000.0)
    return j.select("match_id", "first_sender_id", "first_at", "reply_at", secs.alias("reply_seconds"))


def conversation_stats(matches: DataFrame, messages: DataFrame) -> DataFrame:
    """Per match: message count, per-side counts, first and last time, mean length.

    Messages are first combined per (match, sender) map-side, so only a few
    rows per match reach the join with the matches table.
    """
    m = matches.select(F.col("id").alias("match_id"), "user1_id", "user2_id")
    per_sender = messages.groupBy("match_id", "sender_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.length("content")).alias("chars"),
        F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
    j = m.join(per_sender, "match_id", "left")
    g = j.groupBy("match_id").agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(F.col("sender_id") == F.col("user1_id"), F.col("n"))).alias("from_user1"),
        F.sum(F.when(F.col("sender_id") == F.col("user2_id"), F.col("n"))).alias("from_user2"),
        F.min("lo").alias("first_at"), F.max("hi").alias("last_at"),
        (F.sum("chars") / F.sum("n")).alias("avg_chars"))
    return g.select("match_id", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
                    F.coalesce("from_user1", F.lit(0)).cast("long").alias("from_user1"),
                    F.coalesce("from_user2", F.lit(0)).cast("long").alias("from_user2"),
                    "first_at", "last_at", F.col("avg_chars").cast("double").alias("avg_chars"))
