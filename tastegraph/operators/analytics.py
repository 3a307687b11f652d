"""Dashboards and distributions over swipes, matches and messages.

Counts per day use UTC dates. Distinct counts are planned as two-level
aggregates (per day and user first), so a busy day is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.functions.archetype import archetype_id
from tastegraph.functions.text import utc_day
from tastegraph.operators.matching import match_edges
from tastegraph.operators.ordering import running_last
from tastegraph.operators.taste import meme_tag_lists, pack_vectors, tag_counts


def daily_streaks(visits: DataFrame) -> DataFrame:
    """(user_id, day, streak): consecutive-day visit streaks per user.

    Visits collapse to distinct UTC days first, so a user's window holds at
    most one row per calendar day; islands of consecutive days share
    day - row_number.
    """
    days = visits.select("user_id", utc_day("ts").alias("day")).distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    isl = days.withColumn("_island", F.date_sub("day", F.row_number().over(w)))
    w2 = Window.partitionBy("user_id", "_island").orderBy("day")
    return isl.select("user_id", "day", F.row_number().over(w2).cast("int").alias("streak"))


def archetype_distribution(users: DataFrame, swipes: DataFrame, memes: DataFrame) -> DataFrame:
    """(archetype, users, share) over regular users with at least one stored swipe."""
    regular = users.where(~F.col("is_demo_profile")).select(F.col("id").alias("user_id"))
    swiped = swipes.select("user_id").distinct().join(regular, "user_id", "left_semi")
    vec = pack_vectors(tag_counts(swipes, memes))
    a = swiped.join(vec, "user_id", "left").select(archetype_id("vector").alias("archetype"))
    g = a.groupBy("archetype").agg(F.count(F.lit(1)).alias("users"))
    # At most four rows: one window over all of them.
    return g.select("archetype", "users", (F.col("users") / F.sum("users").over(Window.partitionBy())).alias("share"))


def tag_like_rates(swipes: DataFrame, memes: DataFrame) -> DataFrame:
    """(tag, likes, dislikes, like_rate, swipers) across all stored swipes.

    Per (user, tag) counts come first; a tag's swipers are then simply its
    rows, so no separate distinct count is needed.
    """
    c = tag_counts(swipes, memes)
    g = c.groupBy("tag").agg(F.sum("likes").alias("likes"), F.sum("dislikes").alias("dislikes"),
                             F.count(F.lit(1)).alias("swipers"))
    return g.select("tag", F.col("likes").cast("long"), F.col("dislikes").cast("long"),
                    (F.col("likes") / (F.col("likes") + F.col("dislikes"))).alias("like_rate"),
                    F.col("swipers").cast("long"))


def item_engagement(memes: DataFrame, swipes: DataFrame) -> DataFrame:
    """(meme_id, likes, dislikes, like_rate) per catalogue item; like_rate null without swipes."""
    c = swipes.groupBy("meme_id").agg(F.count_if(F.col("swipe_type") == "like").alias("l"),
                                      F.count_if(F.col("swipe_type") == "dislike").alias("d"))
    j = memes.select(F.col("id").alias("meme_id")).join(c, "meme_id", "left")
    likes = F.coalesce("l", F.lit(0)).cast("long")
    dislikes = F.coalesce("d", F.lit(0)).cast("long")
    rate = F.when(likes + dislikes > 0, likes / (likes + dislikes))
    return j.select("meme_id", likes.alias("likes"), dislikes.alias("dislikes"), rate.alias("like_rate"))


def trending_items_daily(swipes: DataFrame, top: int = 10) -> DataFrame:
    """(day, pos, meme_id, likes): each UTC day's most-liked items, ties by smaller id."""
    c = (swipes.where(F.col("swipe_type") == "like")
         .groupBy(utc_day("created_at").alias("day"), "meme_id").agg(F.count(F.lit(1)).alias("likes")))
    w = Window.partitionBy("day").orderBy(F.col("likes").desc(), F.col("meme_id"))
    return (c.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= top)
            .select("day", F.col("pos").cast("int"), "meme_id", "likes"))


def daily_activity(swipes: DataFrame, matches: DataFrame, messages: DataFrame) -> DataFrame:
    """(day, swipes, likes, swipers, new_matches, messages, chatters) per active UTC day."""
    s = swipes.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("swipes"), F.count_if(F.col("swipe_type") == "like").alias("likes"),
        F.count_distinct("user_id").alias("swipers"))
    m = matches.groupBy(utc_day("created_at").alias("day")).agg(F.count(F.lit(1)).alias("new_matches"))
    g = messages.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("sender_id").alias("chatters"))
    j = s.join(m, "day", "full").join(g, "day", "full")
    cols = ["swipes", "likes", "swipers", "new_matches", "messages", "chatters"]
    return j.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def match_funnel(users: DataFrame, swipes: DataFrame, matches: DataFrame, messages: DataFrame,
                 every: int = 20) -> DataFrame:
    """(gender, users, swiped, calibrated, matched, conversed) over regular users."""
    regular = users.where(~F.col("is_demo_profile")).select(F.col("id").alias("user_id"), "gender")
    sc = swipes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    e = match_edges(matches).select("match_id", "user_id", "peer_id")
    matched = e.select("user_id").distinct().withColumn("_m", F.lit(True))
    senders = messages.select("match_id", "sender_id").distinct()
    mm = matches.select(F.col("id").alias("match_id"), "user1_id", "user2_id").join(senders, "match_id")
    two_sided = (mm.groupBy("match_id").agg(
        F.bool_or(F.col("sender_id") == F.col("user1_id")).alias("a"),
        F.bool_or(F.col("sender_id") == F.col("user2_id")).alias("b"))
        .where(F.col("a") & F.col("b")).select("match_id"))
    conversed = e.join(two_sided, "match_id", "left_semi").select("user_id").distinct().withColumn("_c", F.lit(True))
    j = regular.join(sc, "user_id", "left").join(matched, "user_id", "left").join(conversed, "user_id", "left")
    n = F.coalesce("n", F.lit(0))
    return j.groupBy("gender").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(n >= 1).alias("swiped"),
        F.count_if(n >= every).alias("calibrated"), F.count_if(F.col("_m").isNotNull()).alias("matched"),
        F.count_if(F.col("_c").isNotNull()).alias("conversed"))


def heavy_swipers(swipes: DataFrame, top: int = 100) -> DataFrame:
    """(pos, user_id, swipes, likes, share): the users with the most stored swipes."""
    per = swipes.groupBy("user_id").agg(F.count(F.lit(1)).alias("swipes"),
                                        F.count_if(F.col("swipe_type") == "like").alias("likes"))
    total = swipes.agg(F.count(F.lit(1)).alias("_t"))
    best = per.orderBy(F.col("swipes").desc(), F.col("user_id")).limit(top)
    # ``best`` holds at most ``top`` rows and ``total`` one row.
    w = Window.orderBy(F.col("swipes").desc(), F.col("user_id"))
    return best.join(F.broadcast(total)).select(
        F.row_number().over(w).cast("int").alias("pos"), "user_id", "swipes", "likes",
        (F.col("swipes") / F.col("_t")).alias("share"))


def approx_daily_swipers(swipes: DataFrame, exact_below: int = 200, rsd: float = 0.01) -> DataFrame:
    """(day, swipers): HyperLogLog++ estimate of distinct swiping users per UTC day.

    Days whose estimate is under ``exact_below`` are recounted exactly; they
    are small by construction, so the recount reads few rows.
    """
    s = swipes.select(utc_day("created_at").alias("day"), "user_id")
    est = s.groupBy("day").agg(F.approx_count_distinct("user_id", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select("day")
    exact = (s.join(F.broadcast(small), "day", "left_semi").groupBy("day")
             .agg(F.count_distinct("user_id").alias("exact")))
    return est.join(exact, "day", "left").select(
        "day", F.coalesce("exact", "est").cast("long").alias("swipers"))


def swipe_count_quantiles(swipes: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """(quantile, swipes): approximate quantiles of stored swipes per user (rank error 1/accuracy)."""
    per = swipes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    q = per.agg(F.percentile_approx("n", list(quantiles), accuracy).alias("qs"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("quantile"),
                                          F.col("qs").alias("swipes")))).select(
        F.col("quantile").cast("double"), F.col("swipes").cast("long"))


def user_tag_affinity(users: DataFrame, swipes: DataFrame, memes: DataFrame, top: int = 20) -> DataFrame:
    """(tag, pos, user_id, weight): per tag, the regular users with the highest weight.

    The literal top-k lets Spark keep each task's best k per tag before the
    shuffle (a partial window group limit), so a popular tag moves only k rows
    per task.
    """
    regular = users.where(~F.col("is_demo_profile")).select(F.col("id").alias("user_id"))
    vec = pack_vectors(tag_counts(swipes, memes)).join(regular, "user_id", "left_semi")
    rows = vec.select("user_id", F.explode("vector").alias("tag", "weight"))
    w = Window.partitionBy("tag").orderBy(F.col("weight").desc(), F.col("user_id"))
    return (rows.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= top)
            .select("tag", F.col("pos").cast("int"), "user_id", "weight"))


def archetype_pair_matches(users: DataFrame, matches: DataFrame) -> DataFrame:
    """(regular_title, pool_title, matches, avg_score): stored matches by the two sides' cached titles.

    Each stored match between a regular user and a pool profile counts once,
    under the regular user's and the pool member's stored archetype titles
    ('Unknown' when missing); shows which archetypes the matcher pairs.
    """
    u = users.select("id", "is_demo_profile", F.coalesce("archetype", F.lit("Unknown")).alias("title"))
    a = u.select(F.col("id").alias("user1_id"), F.col("is_demo_profile").alias("d1"), F.col("title").alias("t1"))
    b = u.select(F.col("id").alias("user2_id"), F.col("is_demo_profile").alias("d2"), F.col("title").alias("t2"))
    j = matches.join(a, "user1_id").join(b, "user2_id").where(F.col("d1") != F.col("d2"))
    regular = F.when(F.col("d1"), F.col("t2")).otherwise(F.col("t1"))
    pool = F.when(F.col("d1"), F.col("t1")).otherwise(F.col("t2"))
    return j.groupBy(regular.alias("regular_title"), pool.alias("pool_title")).agg(
        F.count(F.lit(1)).alias("matches"), F.avg("compatibility_score").alias("avg_score"))


def signup_retention(users: DataFrame, swipes: DataFrame, messages: DataFrame) -> DataFrame:
    """(cohort, week, users, active, rate) of weekly signup cohorts of regular users.

    Weeks start on Monday, 00:00 UTC, whatever the session's zone. A user is
    active in a week with a swipe or a sent message; week 0 is always there.
    """
    week = F.floor((F.unix_seconds("created_at") - 4 * 86400) / (7 * 86400))  # 1970-01-05 was a Monday
    joined = users.where(~F.col("is_demo_profile")).select(F.col("id").alias("user_id"), week.alias("joined"))
    active = (swipes.select("user_id", week.alias("at"))
              .unionByName(messages.select(F.col("sender_id").alias("user_id"), week.alias("at"))).distinct())
    sizes = joined.groupBy("joined").agg(F.count("*").alias("users"))
    seen = (joined.join(active, "user_id").where("at >= joined")
            .select("joined", (F.col("at") - F.col("joined")).cast("int").alias("week"), F.lit(1).alias("n"))
            .unionByName(sizes.select("joined", F.lit(0).alias("week"), F.lit(0).alias("n"))))
    return (seen.groupBy("joined", "week").agg(F.sum("n").alias("active")).join(sizes, "joined")
            .select(F.date_add(F.lit("1970-01-05").cast("date"), (F.col("joined") * 7).cast("int")).alias("cohort"),
                    "week", "users", "active", (F.col("active") / F.col("users")).alias("rate")))


def match_conversion(users: DataFrame, vectors: DataFrame, matches: DataFrame, messages: DataFrame, days: int = 7) -> DataFrame:
    """(user_archetype, peer_archetype, matches, converted, share) of matches made at milestones.

    ``vectors`` is ``milestone_vectors`` output; a match counts with the user's last milestone
    before it. It is converted if both sides wrote within ``days`` of it.
    """
    regular = users.where(~F.col("is_demo_profile")).select(F.col("id").alias("user_id"))
    pool = users.where("is_demo_profile").select(F.col("id").alias("peer_id"), archetype_id("personality_vector").alias("peer_archetype"))
    made = match_edges(matches).join(regular, "user_id").join(pool, "peer_id")
    # Matches take their place among the user's milestones by time, after those of the same moment.
    fired = vectors.select("user_id", "milestone", F.col("fired_at").alias("created_at"), F.col("archetype").alias("user_archetype"))
    events = made.select("match_id", "user_id", "peer_id", "peer_archetype", "created_at").distinct().withColumn(
        "milestone", F.lit(2**63 - 1)).unionByName(fired, allowMissingColumns=True)
    reached = (running_last(events, ["user_id"], "created_at", "milestone", ["user_archetype"])
               .where(F.col("match_id").isNotNull() & F.col("user_archetype").isNotNull()).drop("milestone"))
    said = messages.select("match_id", "sender_id", F.col("created_at").alias("said_at"))
    in_time = F.col("said_at").between(F.col("created_at"), F.col("created_at") + F.make_dt_interval(hours=F.lit(24 * days)))
    wrote = (reached.join(said, "match_id").where(in_time).groupBy("match_id")
             .agg((F.bool_or(F.col("sender_id") == F.col("user_id")) & F.bool_or(F.col("sender_id") == F.col("peer_id"))).alias("both")))
    total, converted = F.count("*"), F.count_if("both")
    return reached.join(wrote, "match_id", "left").groupBy("user_archetype", "peer_archetype").agg(
        total.alias("matches"), converted.alias("converted"), (converted / total).alias("share"))


def taste_backtest(ordinals: DataFrame, vectors: DataFrame, memes: DataFrame, every: int = 20) -> DataFrame:
    """(band, swipes, likes, like_rate): how often users like items, by how well these fit their earlier taste.

    ``ordinals`` are swipes numbered per user as ``n``; each is judged by the vector of the last
    milestone finished before it. The fit is the mean weight of the item's tags, in ten bands.
    """
    judged = (ordinals.where(F.col("n") > every).withColumn("milestone", F.floor((F.col("n") - 1) / every))
              .join(meme_tag_lists(memes).where(F.size("tags") > 0), "meme_id")
              .join(vectors.select("user_id", "milestone", "vector"), ["user_id", "milestone"]))
    weight = F.aggregate("tags", F.lit(0.0), lambda acc, t: acc + F.coalesce(F.try_element_at("vector", t), F.lit(0.0)))
    billionths = F.round(weight / F.size("tags") * 1e9).cast("long")  # whole numbers keep band limits exact
    band = F.least(F.floor(billionths / 100_000_000), F.lit(9)).cast("int")
    likes = F.count_if(F.col("swipe_type") == "like")
    return judged.groupBy(band.alias("band")).agg(F.count("*").alias("swipes"), likes.alias("likes"), (likes / F.count("*")).alias("like_rate"))
