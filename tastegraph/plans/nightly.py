"""The nightly load: everything that arrived, applied in order, as the next snapshot of all tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.config import DEFAULT, Config
from tastegraph.operators import catalog as C
from tastegraph.operators import matching as M
from tastegraph.operators import messaging as MG
from tastegraph.operators import profiles as PR
from tastegraph.operators import swipes as SW
from tastegraph.plans.loader import Tables
from tastegraph.plans.milestones import store_latest
from tastegraph.sources.sinks import write_snapshot, written
from tastegraph.sources.snapshots import commit_load, current_load, loads, start_snapshots
from tastegraph.sources.tables import SCHEMAS
from tastegraph.session import work_dir

STORED = ("users", "memes", "swipes", "matches", "messages")


def run_nightly_load(spark: SparkSession, root: str, arrived_base: str, load_id: str, cfg: Config = DEFAULT) -> str:
    """Apply the requests under ``arrived_base`` to the snapshot in use under ``root``; returns the new one's folder.

    Signups, pool profiles, profile edits, feed pages, swipes and messages are applied in this
    order, each to the tables as the steps before left them. The new folder also holds every
    request's status under ``requests`` and the rows of each table before and after under
    ``report``. It comes into use only when all of it is written. A load whose id is committed
    already isn't applied again.
    """
    done = loads(spark, root).where(F.col("load_id") == load_id).first()
    if done:
        return done.folder
    last = current_load(spark, root)
    t, new = Tables(spark, last.folder), Tables(spark, arrived_base)
    out = f"{root.rstrip('/')}/{load_id}-{uuid.uuid4().hex}"

    def keep(name: str, df: DataFrame) -> DataFrame:
        write_snapshot(df, f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    def stored(name: str, df: DataFrame) -> DataFrame:
        return keep(f"{name}.parquet", df.select(*SCHEMAS[name].fieldNames()))

    signups = keep("requests/signups", PR.provision_users(new("signups"), t.users("id")))
    pool, users = PR.upsert_pool(new("pool_profiles"), t.users().unionByName(PR.provisioned_rows(signups)))
    users = written(users, "nightly-pool")
    keep("requests/pool_profiles", pool)
    patches, users = PR.patch_profiles(new("profile_patches"), users)
    users = written(users, "nightly-users")
    keep("requests/profile_patches", patches)

    items = C.as_catalogue_rows(C.ingest_rows(new("listings"), load_id))
    memes = stored("memes", t.memes().unionByName(items))

    swipes, matches = t.swipes(), t.matches()
    asked = keep("requests/swipe_attempts", SW.swipe_status(
        new("swipe_attempts"), swipes.select("user_id", "meme_id"), users.select("id"), memes.select("id")))
    after = SW.refresh_after_batch(asked, swipes, users, memes.select("id", "tags"), matches, cfg)
    stored("swipes", after["swipes"])
    stored("users", store_latest(users, after["latest"]))
    matches = stored("matches", matches.unionByName(after["match_rows"]))

    messages = t.messages()
    said = keep("requests/message_attempts", MG.record_messages(new("message_attempts"), matches).join(
        messages.select("id"), "id", "left_anti"))
    stored("messages", messages.unionByName(MG.accepted_messages(said)))

    counts = [(name, t(name).count(), Tables(spark, out)(name).count()) for name in STORED]
    write_snapshot(spark.createDataFrame(counts, "table_name string, rows_before long, rows_after long"), f"{out}/report")
    commit_load(spark, root, last.number + 1, load_id, out)
    return out


def account_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per regular account: profile fields, its swipes, the matches that name it and the messages it sent."""
    t = Tables(spark, base)
    users = t.users("id", "gender", "profile_completed", "archetype", "is_demo_profile").where(~F.col("is_demo_profile"))

    def counted(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(key).alias("user_id")).agg(F.count("*").alias(name))

    out = users.drop("is_demo_profile").withColumnRenamed("id", "user_id")
    for part in (counted(t.swipes("user_id"), "user_id", "swipes"), counted(M.match_edges(t.matches()), "user_id", "matches"),
                 counted(t.messages("sender_id"), "sender_id", "messages")):
        out = out.join(part, "user_id", "left")
    return out.fillna(0, ["swipes", "matches", "messages"])


def nightly_load(spark: SparkSession, base: str) -> DataFrame:
    """Load all requests under ``base`` onto its tables; returns the accounts' activity afterwards."""
    root = work_dir(spark, "nightly")
    start_snapshots(spark, root, base)
    return account_activity(spark, run_nightly_load(spark, root, base, "first"))
