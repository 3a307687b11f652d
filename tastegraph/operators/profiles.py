"""Profiles: provisioning, pool upserts, validated edits and derived profile views.

Profile changes return the next users snapshot (Parquet has no row updates);
ids for created rows are hashed from natural keys so reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.archetype import archetype_id
from tastegraph.functions.profile_fields import display_label, masked_email
from tastegraph.functions.text import stable_uuid, strict_json, utrim
from tastegraph.operators.ordering import running_last
from tastegraph.sources.tables import USERS, VECTOR, empty_vector

USER_COLUMNS = [f.name for f in USERS.fields]


def _typed_users(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in USERS.fields])


def provision_users(signups: DataFrame, users: DataFrame) -> DataFrame:
    """(id, email, gender, status, created_at) per distinct signup id.

    The earliest signup by created_at, then email, stands for an id. Status is
    'exists' for ids already in users, 'rejected' for a gender other than
    exactly male, female or other, else 'created'.
    """
    first = signups.groupBy("id").agg(
        F.min_by(F.struct("email", "raw_user_meta_data", "created_at"), F.struct("created_at", "email")).alias("s"))
    email = F.coalesce(F.lower(utrim(F.col("s.email"))), F.lit(""))
    gender = F.coalesce(F.get_json_object(F.col("s.raw_user_meta_data"), "$.gender"), F.lit("male"))
    known = users.select(F.col("id"), F.lit(True).alias("_known"))
    x = first.select("id", email.alias("email"), gender.alias("gender"), F.col("s.created_at").alias("created_at"))
    x = x.join(known, "id", "left")
    status = (F.when(F.col("_known").isNotNull(), "exists")
              .when(~F.col("gender").isin("male", "female", "other"), "rejected")
              .otherwise("created"))
    return x.select("id", "email", "gender", status.alias("status"), "created_at")


def provisioned_rows(provisioned: DataFrame) -> DataFrame:
    """New users rows for 'created' signups."""
    c = provisioned.where(F.col("status") == "created")
    return _typed_users(c.select(
        "id", "email", "gender", empty_vector().alias("personality_vector"), F.lit(None).alias("avatar_url"),
        F.lit(None).alias("age"), F.lit(None).alias("display_name"), F.lit(False).alias("profile_completed"),
        F.lit(False).alias("is_demo_profile"), F.lit(None).alias("archetype"), "created_at"))


def upsert_pool(pool: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert pool profiles by exact email; returns (report, next users snapshot).

    The row with the latest updated_at wins per email (ties: larger display
    name). Users rows with that email take its five fields and both flags;
    other emails create pool rows with an id hashed from the email.
    """
    win = pool.groupBy("email").agg(F.max_by(
        F.struct("gender", "display_name", "age", "avatar_url", "personality_vector", "updated_at"),
        F.struct("updated_at", "display_name")).alias("w")).select("email", "w.*")
    existing = users.select("email").distinct().withColumn("_hit", F.lit(True))
    report = win.join(existing, "email", "left").select(
        "email", F.when(F.col("_hit"), "updated").otherwise("created").alias("action"),
        "gender", "display_name", "age", "avatar_url", "personality_vector")

    u = users.join(win.select("email", *[F.col(c).alias("_" + c) for c in
                                         ("gender", "display_name", "age", "avatar_url", "personality_vector")],
                              F.lit(True).alias("_w")), "email", "left")
    cols = []
    for c in USER_COLUMNS:
        if c in ("gender", "display_name", "age", "avatar_url", "personality_vector"):
            cols.append(F.when(F.col("_w"), F.col("_" + c)).otherwise(F.col(c)).alias(c))
        elif c in ("is_demo_profile", "profile_completed"):
            cols.append(F.when(F.col("_w"), F.lit(True)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    updated = u.select(*cols)
    created = report.where(F.col("action") == "created").join(win.select("email", "updated_at"), "email")
    new_rows = _typed_users(created.select(
        stable_uuid(F.lit("pool"), "email").alias("id"), "email", "gender", "personality_vector", "avatar_url",
        "age", "display_name", F.lit(True).alias("profile_completed"), F.lit(True).alias("is_demo_profile"),
        F.lit(None).alias("archetype"), F.col("updated_at").alias("created_at")))
    return report, _typed_users(updated).unionByName(new_rows)


_NUMERIC = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*_NUMERIC) | t.startswith("DECIMAL")


def patch_profiles(patches: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply profile edits in order; returns (status per patch, next users snapshot).

    Per user, patches apply by created_at then id. A patch is 'unknown_user'
    for a user not in users, 'rejected' when its body is not a JSON object or
    has an age that is null or not an integer from 18 to 120, else 'applied'.
    A field's value after a patch is the last applied patch's value for it, or
    the stored value, an avatar_url being set by a string or null only; can_complete is tested on that merged row, and a true
    result sets profile_completed, which never turns false.
    """
    p = patches.dropDuplicates(["id"])
    v = strict_json(F.col("body"))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def field(k):
        return F.try_variant_get(v, f"$.{k}", "variant")

    age = field("age")
    age_d = F.try_variant_get(age, "$", "double")
    age_ok = age.isNull() | (_is_number(age) & (age_d == F.floor(age_d)) & (age_d >= 18) & (age_d <= 120))
    u = users.select(F.col("id").alias("user_id"), F.col("gender").alias("g0"), F.col("age").alias("a0"),
                     F.col("display_name").alias("d0"), F.col("avatar_url").alias("v0"),
                     F.col("profile_completed").alias("c0"), F.lit(True).alias("_known"))
    x = p.join(u, "user_id", "left")
    status = (F.when(F.col("_known").isNull(), "unknown_user")
              .when(~is_obj | ~F.coalesce(age_ok, F.lit(False)), "rejected")
              .otherwise("applied"))
    x = x.withColumn("status", status)
    applied = F.col("status") == "applied"

    g = field("gender")
    g_s = F.when(F.schema_of_variant(g) == "STRING", F.try_variant_get(g, "$", "string"))
    set_gender = F.when(applied & g_s.isin("male", "female"), F.struct(g_s.alias("x")))
    set_age = F.when(applied & age.isNotNull(), F.struct(F.try_variant_get(age, "$", "int").alias("x")))
    d = field("display_name")
    d_val = F.when(F.schema_of_variant(d) == "STRING", utrim(F.try_variant_get(d, "$", "string")))
    set_name = F.when(applied & d.isNotNull(), F.struct(d_val.alias("x")))
    a = field("avatar_url")
    is_text = F.schema_of_variant(a) == "STRING"
    a_val = F.when(is_text, F.try_variant_get(a, "$", "string"))
    set_avatar = F.when(applied & (F.is_variant_null(a) | is_text), F.struct(a_val.alias("x")))
    x = x.select("id", "user_id", "created_at", "status", "g0", "a0", "d0", "v0", "c0",
                 set_gender.alias("sg"), set_age.alias("sa"), set_name.alias("sn"), set_avatar.alias("sv"))

    # Each field's latest set value up to every patch, split by hour so a user with very many
    # patches never sits whole in one task; a null struct means the patch leaves the field alone.
    x = running_last(x, ["user_id"], "created_at", "id", ["sg", "sa", "sn", "sv"])

    def merged(s, stored):
        return F.when(F.col(s).isNotNull(), F.col(s)["x"]).otherwise(F.col(stored))

    x = x.select("id", "user_id", "created_at", "status",
                 merged("sg", "g0").alias("gender"), merged("sa", "a0").alias("age"),
                 merged("sn", "d0").alias("display_name"), merged("sv", "v0").alias("avatar_url"))
    can = (F.coalesce(F.length("avatar_url") > 0, F.lit(False)) & F.coalesce(F.col("age") >= 18, F.lit(False))
           & F.coalesce(F.col("gender").isin("male", "female"), F.lit(False)))
    x = x.withColumn("can_complete", F.when(F.col("status") == "applied", can))
    statuses = x.select("id", "user_id", "status", "can_complete")

    # Next snapshot: each known user's fields after its last patch, and the flag.
    finals = x.where(F.col("status") != "unknown_user").groupBy("user_id").agg(
        F.max_by(F.struct("gender", "age", "display_name", "avatar_url"), F.struct("created_at", "id")).alias("f"),
        F.bool_or(F.coalesce("can_complete", F.lit(False))).alias("done"))
    j = users.join(finals.withColumnRenamed("user_id", "id"), "id", "left")
    has = F.col("f").isNotNull()
    cols = []
    for c in USER_COLUMNS:
        if c in ("gender", "age", "display_name", "avatar_url"):
            cols.append(F.when(has, F.col("f")[c]).otherwise(F.col(c)).alias(c))
        elif c == "profile_completed":
            cols.append((F.coalesce(F.col(c), F.lit(False)) | F.coalesce("done", F.lit(False))).alias(c))
        else:
            cols.append(F.col(c))
    return statuses, _typed_users(j.select(*cols))


def onboarding_status(users: DataFrame) -> DataFrame:
    """(user_id, can_complete, onboarded) per users row."""
    can = (F.coalesce(F.length("avatar_url") > 0, F.lit(False)) & F.coalesce(F.col("age") >= 18, F.lit(False))
           & F.coalesce(F.col("gender").isin("male", "female"), F.lit(False)))
    return users.select(F.col("id").alias("user_id"), can.alias("can_complete"),
                        F.col("profile_completed").alias("onboarded"))


def profile_summary(users: DataFrame, swipes: DataFrame) -> DataFrame:
    """Stored profile fields, stored swipe count and the archetype of the stored vector."""
    c = swipes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    j = users.withColumnRenamed("id", "user_id").join(c, "user_id", "left")
    return j.select("user_id", "email", "gender", "display_name", "age", "avatar_url", "profile_completed",
                    F.coalesce("n", F.lit(0)).cast("long").alias("swipe_count"),
                    archetype_id("personality_vector", empty_as=None).alias("archetype"))


def mask_profiles(users: DataFrame, fallback: str = "Your match") -> DataFrame:
    """(user_id, masked_email, label, initial): the masked directory shown to matches."""
    label = display_label("display_name", "email", fallback)
    return users.select(F.col("id").alias("user_id"), masked_email("email").alias("masked_email"),
                        label.alias("label"), F.upper(F.substring(label, 1, 1)).alias("initial"))


def upgrade_users(legacy: DataFrame) -> DataFrame:
    """Legacy rows (id, email, gender, personality_vector, created_at) with the later columns backfilled."""
    return _typed_users(legacy.select(
        "id", "email", "gender", F.col("personality_vector").cast(VECTOR).alias("personality_vector"),
        F.lit(None).alias("avatar_url"), F.lit(None).alias("age"), F.lit(None).alias("display_name"),
        F.lit(False).alias("profile_completed"), F.lit(False).alias("is_demo_profile"),
        F.lit(None).alias("archetype"), "created_at"))
