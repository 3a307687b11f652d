"""How likely a user is to like an item, learnt from past swipes, to order feeds by liking.

The model adds up three leans: that of the user, of the item, and of the item's tags. A lean is the
log odds of a like among the key's past swipes against those of all swipes, drawn towards zero
where swipes are few. Logistic regression weighs them; while it learns, a swipe's own
outcome is left out of its leans. Unseen users, items and tags lean nowhere, so every pair
gets a chance strictly between 0 and 1.
"""

from __future__ import annotations

import dataclasses
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.operators.taste import meme_tag_lists
from tastegraph.sources.sinks import written

#: Average swipes that a key without any counts as.
PRIOR = 5.0
LEANS = ("user_lean", "item_lean", "tag_lean")


def learning_swipes(swipes: DataFrame, share: float = 0.8) -> Column:
    """Whether a swipe is among the first ``share`` of all by created_at, then id.

    Swipes are counted by hour; only the hour in which the share ends is put in order.
    """
    at = F.unix_micros("created_at")
    hour = F.floor(at / 3_600_000_000)
    hours = swipes.groupBy(hour.alias("hour")).agg(F.count("*").alias("n"))
    upto = hours.withColumn("upto", F.sum("n").over(Window.orderBy("hour")))
    wanted = math.floor(share * swipes.count())
    last = upto.where(F.col("upto") >= wanted).orderBy("hour").first()
    if not wanted or last is None:
        return F.lit(False)
    place = F.row_number().over(Window.orderBy("at", "id"))
    end = (swipes.where(hour == last.hour).select(at.alias("at"), "id").withColumn("place", place)
           .where(F.col("place") == wanted - (last.upto - last.n)).first())
    return (at < end["at"]) | ((at == end["at"]) & (F.col("id") <= end["id"]))


@dataclasses.dataclass
class LikeModel:
    """What was learnt: (user_id, likes, n), (meme_id, likes, n), (meme_id, tag_lean), and the weights of the leans."""

    users: DataFrame
    items: DataFrame
    tags: DataFrame
    base: float
    start: float
    weights: tuple[float, ...]

    def save(self, folder: str) -> None:
        """Keep the model for later use."""
        for name in ("users", "items", "tags"):
            getattr(self, name).write.parquet(f"{folder}/{name}")
        self.users.sparkSession.createDataFrame([(self.base, self.start, list(self.weights))], "base double, start double, weights array<double>"
                                                ).coalesce(1).write.parquet(f"{folder}/weights")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> LikeModel:
        """Read a saved model."""
        w = spark.read.parquet(f"{folder}/weights").first()
        return LikeModel(*(spark.read.parquet(f"{folder}/{name}") for name in ("users", "items", "tags")), w.base, w.start, tuple(w.weights))

    def with_leans(self, pairs: DataFrame, own: Column | None = None) -> DataFrame:
        """Add the three leans to (user_id, meme_id); ``own`` is the outcome, 0 or 1, that a pair added to the counts."""
        u = self.users.select("user_id", F.col("likes").alias("_ul"), F.col("n").alias("_un"))
        m = self.items.select("meme_id", F.col("likes").alias("_ml"), F.col("n").alias("_mn"))
        less, one = (F.lit(0), 0) if own is None else (own, 1)
        return (pairs.join(u, "user_id", "left").join(m, "meme_id", "left").join(self.tags, "meme_id", "left")
                .withColumns({"user_lean": lean(F.col("_ul") - less, F.col("_un") - one, self.base),
                              "item_lean": lean(F.col("_ml") - less, F.col("_mn") - one, self.base),
                              "tag_lean": F.coalesce("tag_lean", F.lit(0.0))}).drop("_ul", "_un", "_ml", "_mn"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``like_chance`` to (user_id, meme_id) pairs."""
        return self.with_leans(pairs).withColumn("like_chance", self._chance(*map(F.col, LEANS))).drop(*LEANS)

    def _chance(self, *leans: Column) -> Column:
        total = sum((c * w for c, w in zip(leans, self.weights)), F.lit(self.start))
        return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))))

    def feeds(self, unseen: DataFrame, items: DataFrame) -> DataFrame:
        """(user_id, pos, meme_id, like_chance): each user's items of (user_id, unseen), likeliest first.

        ``items`` has the meme_id of all items in the lists. They are few, so their leans go to every user's
        row, where the list is put in order; no (user, item) row is joined or shuffled.
        """
        leans = self.with_leans(items.select("meme_id", F.lit(None).cast("string").alias("user_id"))).agg(F.map_from_entries(F.collect_list(
            F.struct("meme_id", F.struct("item_lean", "tag_lean")))).alias("leans"))
        users = unseen.join(self.users, "user_id", "left").select("user_id", "unseen", lean(F.col("likes"), F.col("n"), self.base).alias("user_lean"))

        def placed(x: Column) -> Column:
            return F.struct((-self._chance(F.col("user_lean"), x["of"]["item_lean"], x["of"]["tag_lean"])).alias("less"), x["meme_id"].alias("meme_id"))

        # Each item is looked up once: a map is searched from its start.
        known = F.transform("unseen", lambda m: F.struct(m.alias("meme_id"), F.col("leans")[m].alias("of")))
        rows = users.join(F.broadcast(leans), how="left").select("user_id", F.posexplode(F.sort_array(F.transform(known, placed))).alias("pos", "item"))
        return rows.select("user_id", (F.col("pos") + 1).alias("pos"), "item.meme_id", (-F.col("item.less")).alias("like_chance"))


def lean(likes: Column, n: Column, base: float) -> Column:
    """Log odds of a like against those of all swipes; 0 without swipes."""
    likes, n = F.coalesce(likes, F.lit(0)), F.coalesce(n, F.lit(0))
    return F.log((likes + PRIOR * base) / (n - likes + PRIOR * (1 - base))) - math.log(base / (1 - base))


def fit_likes(swipes: DataFrame, memes: DataFrame) -> LikeModel:
    """Learn from (user_id, meme_id, swipe_type) swipes and the items' tags."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    rows = swipes.select("user_id", "meme_id", (F.coalesce(F.col("swipe_type"), F.lit("")) == "like").cast("int").alias("liked"))
    likes, n = rows.agg(F.coalesce(F.sum("liked"), F.lit(0)), F.count("*")).first()
    base = (likes + 1) / (n + 2)

    def counts(key: str) -> DataFrame:
        return written(rows.groupBy(key).agg(F.sum("liked").alias("likes"), F.count("*").alias("n")), "like-model")

    items = counts("meme_id")
    tagged = meme_tag_lists(memes).select("meme_id", F.explode(F.array_distinct("tags")).alias("tag"))
    per_tag = tagged.join(items, "meme_id").groupBy("tag").agg(F.sum("likes").alias("likes"), F.sum("n").alias("n"))
    per_tag = per_tag.select("tag", lean(F.col("likes"), F.col("n"), base).alias("lean"))
    tags = written(tagged.join(per_tag, "tag").groupBy("meme_id").agg(F.avg("lean").alias("tag_lean")), "like-model")
    model = LikeModel(counts("user_id"), items, tags, base, math.log(base / (1 - base)), (0.0,) * len(LEANS))
    if 0 < likes < n:
        seen = VectorAssembler(inputCols=list(LEANS), outputCol="leans").transform(model.with_leans(rows, F.col("liked")))
        fitted = LogisticRegression(featuresCol="leans", labelCol="liked", regParam=1e-4).fit(written(seen.select("leans", "liked"), "like-model"))
        model.start, model.weights = float(fitted.intercept), tuple(map(float, fitted.coefficients))
    return model


def log_loss(predicted: DataFrame, swipes: DataFrame) -> float:
    """Mean log loss of (swipe_id, like_chance) over the swipes' outcomes."""
    liked = F.coalesce(F.col("swipe_type"), F.lit("")) == "like"
    outcomes = swipes.select(F.col("id").alias("swipe_id"), liked.alias("liked"))
    return predicted.join(outcomes, "swipe_id").agg(F.avg(-F.log(F.when(F.col("liked"), F.col("like_chance")).otherwise(1 - F.col("like_chance"))))).first()[0]
