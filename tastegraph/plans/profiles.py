"""Profile jobs over a folder of tables: provisioning, pool upserts, edits and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators import profiles as PR
from tastegraph.plans.loader import Tables
from tastegraph.plans.sql_fragments import archetype_sql as _arch
from tastegraph.plans.sql_fragments import WS_SQL as _WS
from tastegraph.sources.sinks import write_snapshot


def provision_users(spark: SparkSession, base: str) -> DataFrame:
    """One profile per new account from the identity service's signups."""
    t = Tables(spark, base)
    return PR.provision_users(t("signups"), t.users("id")).select("id", "email", "gender", "status")


def run_provision_users(spark: SparkSession, base: str, users_out: str) -> DataFrame:
    """Write the users snapshot with created rows to ``users_out``; returns the statuses."""
    t = Tables(spark, base)
    p = PR.provision_users(t("signups"), t.users("id")).cache()
    write_snapshot(t.users().unionByName(PR.provisioned_rows(p)), users_out)
    return p.select("id", "email", "gender", "status")


def upsert_pool(spark: SparkSession, base: str) -> DataFrame:
    """Idempotent upsert of the pool's profiles by email (the per-email report)."""
    t = Tables(spark, base)
    report, _ = PR.upsert_pool(t("pool_profiles"), t.users())
    return report


def run_upsert_pool(spark: SparkSession, base: str, users_out: str) -> DataFrame:
    """Write the users snapshot with updated and created pool rows; returns the report."""
    t = Tables(spark, base)
    report, users = PR.upsert_pool(t("pool_profiles"), t.users())
    write_snapshot(users, users_out)
    return report


def patch_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Status and completion test of every distinct profile edit."""
    t = Tables(spark, base)
    statuses, _ = PR.patch_profiles(t("profile_patches"), t.users())
    return statuses.select("id", "user_id", "status", "can_complete")


def run_patch_profiles(spark: SparkSession, base: str, users_out: str) -> DataFrame:
    """Write the users snapshot after all edits; returns the statuses."""
    t = Tables(spark, base)
    statuses, users = PR.patch_profiles(t("profile_patches"), t.users())
    write_snapshot(users, users_out)
    return statuses


def onboarding_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether each profile could complete onboarding, and its stored flag."""
    return PR.onboarding_status(Tables(spark, base).users())


def profile_summary(spark: SparkSession, base: str) -> DataFrame:
    """Profile view with stored swipe count and the stored vector's archetype."""
    t = Tables(spark, base)
    return PR.profile_summary(t.users(), t.swipes("user_id"))


def mask_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Masked user directory."""
    return PR.mask_profiles(Tables(spark, base).users("id", "email", "display_name"))


# DuckDB SQL stating what each job returns, over the tables registered as views under their names.

PROVISION_USERS_SQL = f"""WITH f AS (
  SELECT DISTINCT ON (id) id, email, raw_user_meta_data AS meta, created_at FROM signups
  ORDER BY id, created_at NULLS FIRST, email NULLS FIRST),
g AS (SELECT id, coalesce(lower(trim(email, {_WS})), '') AS email,
             coalesce(CASE WHEN json_valid(meta) THEN json_extract_string(meta, '$.gender') END, 'male') AS gender
      FROM f)
SELECT id, email, gender,
       CASE WHEN id IN (SELECT id FROM users) THEN 'exists'
            WHEN gender NOT IN ('male', 'female', 'other') THEN 'rejected' ELSE 'created' END AS status
FROM g"""

UPSERT_POOL_SQL = """WITH w AS (
  SELECT DISTINCT ON (email) * FROM pool_profiles ORDER BY email, updated_at DESC NULLS LAST, display_name DESC NULLS LAST)
SELECT email, CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.email = w.email) THEN 'updated' ELSE 'created' END AS action,
       gender, display_name, age, avatar_url, personality_vector
FROM w"""

ONBOARDING_STATUS_SQL = """SELECT id AS user_id,
  coalesce(length(avatar_url) > 0, false) AND coalesce(age >= 18, false) AND coalesce(gender IN ('male', 'female'), false)
    AS can_complete,
  profile_completed AS onboarded
FROM users"""

PROFILE_SUMMARY_SQL = f"""SELECT u.id AS user_id, u.email, u.gender, u.display_name, u.age, u.avatar_url, u.profile_completed,
  CAST((SELECT count(*) FROM swipes s WHERE s.user_id = u.id) AS BIGINT) AS swipe_count,
  CASE WHEN u.personality_vector IS NULL OR cardinality(u.personality_vector) = 0 THEN NULL
       ELSE {_arch("coalesce(CAST(u.personality_vector['{t}'] AS DOUBLE), 0.0)")} END AS archetype
FROM users u"""

MASK_PROFILES_SQL = f"""WITH p AS (SELECT id, email, display_name, string_split(email, '@') AS parts FROM users),
m AS (SELECT id, email, display_name,
        CASE WHEN len(parts) < 2 OR parts[2] = '' THEN email
             ELSE (CASE WHEN length(parts[1]) = 0 THEN '*' WHEN length(parts[1]) <= 2 THEN left(parts[1], 1) || '*'
                        ELSE left(parts[1], 2) || '···' END) || '@' || parts[2] END AS masked
      FROM p),
l AS (SELECT *, CASE WHEN coalesce(trim(display_name, {_WS}), '') <> '' THEN trim(display_name, {_WS})
                     WHEN coalesce(email, '') <> '' THEN masked ELSE 'Your match' END AS label FROM m)
SELECT id AS user_id, masked AS masked_email, label, upper(left(label, 1)) AS initial FROM l"""
