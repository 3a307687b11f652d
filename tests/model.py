"""A slow, obviously-correct Python model of the sequential rules, for tests.

It reads the tables with pyarrow and walks every user's history row by row,
the way the application does for one request at a time.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

WS = set("\t\n\x0b\x0c\r \u00a0\u1680\u2028\u2029\u202f\u205f\u3000\ufeff"
         + "".join(chr(c) for c in range(0x2000, 0x200B)))


def jtrim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and s[i] in WS:
        i += 1
    while j > i and s[j - 1] in WS:
        j -= 1
    return s[i:j]


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def clean_tags(text) -> list[str]:
    try:
        v = json.loads(text)
    except Exception:
        return []
    if isinstance(v, str):
        try:
            v = json.loads(v)
        except Exception:
            return []
    if not isinstance(v, list):
        return []
    out = []
    for x in v:
        if isinstance(x, str):
            t = jtrim(x).lower()
            if t:
                out.append(t)
    return out


def vector(rows: list[tuple[str, list[str]]]) -> dict[str, float]:
    raw: dict[str, int] = defaultdict(int)
    for kind, tags in rows:
        w = 100 if kind == "like" else -35 if kind == "dislike" else 0
        if w == 0:
            continue
        for t in tags:
            raw[t] += w
    if not raw:
        return {}
    lo, hi = min(raw.values()), max(raw.values())
    span = (hi - lo) or 1
    return {k: min(1.0, max(0.0, (v - lo) / span)) for k, v in raw.items()}


def cosine(a: dict, b: dict) -> float:
    dot = sum(a.get(k, 0.0) * b.get(k, 0.0) for k in set(a) | set(b))
    na = math.sqrt(sum(v * v for v in a.values()))
    nb = math.sqrt(sum(v * v for v in b.values()))
    if na == 0 or nb == 0:
        return 0.0
    return dot / (na * nb)


def archetype(v: dict) -> str:
    if not v:
        return "soft_meme_lord"
    dark, wh, sa, ga, an, ani, po = (v.get(k, 0.0) for k in (
        "dark_humor", "wholesome", "sarcasm", "gaming", "animals", "anime", "politics"))
    chaos = (dark + sa + ga) / 3
    soft = (wh + sa) / 2
    lean = (wh + an + ani) / 3
    if lean >= 0.45 and wh >= dark and wh >= sa * 0.9:
        return "wholesome_bean"
    if dark >= 0.5 and dark >= wh and dark >= sa * 0.85:
        return "dark_humor_wizard"
    if chaos >= 0.42 and (ga > 0.35 or po > 0.35 or dark > 0.4):
        return "chaos_goblin"
    if soft >= 0.38 and wh > 0.25 and sa > 0.25:
        return "soft_meme_lord"
    scores = [("chaos_goblin", chaos + po * 0.2), ("soft_meme_lord", soft), ("dark_humor_wizard", dark + sa * 0.5),
              ("wholesome_bean", lean)]
    best = scores[0]
    for s in scores[1:]:
        if s[1] > best[1]:
            best = s
    return best[0]


def histories(base: str) -> dict[str, list[dict]]:
    tags = {m["id"]: clean_tags(m["tags"]) for m in load(base, "memes")}
    per = defaultdict(list)
    for s in load(base, "swipes"):
        s["tags"] = tags.get(s["meme_id"], [])
        per[s["user_id"]].append(s)
    for v in per.values():
        v.sort(key=lambda s: (s["created_at"], s["id"]))
    return per


def milestone_vectors(base: str, every: int = 20) -> dict[tuple[str, int], tuple]:
    out = {}
    for user, rows in histories(base).items():
        for k in range(1, len(rows) // every + 1):
            v = vector([(r["swipe_type"], r["tags"]) for r in rows[:every * k]])
            out[(user, k)] = (rows[every * k - 1]["created_at"], v, archetype(v))
    return out


def milestone_matches(base: str, every: int = 20) -> dict[tuple[str, int], tuple[str, float]]:
    users = load(base, "users")
    pool = [u for u in users if u["is_demo_profile"] and u["personality_vector"]]
    peers = defaultdict(set)
    for m in load(base, "matches"):
        peers[m["user1_id"]].add(m["user2_id"])
        peers[m["user2_id"]].add(m["user1_id"])
    want = {"male": "female", "female": "male"}
    mv = milestone_vectors(base, every)
    hist = histories(base)
    out = {}
    for u in users:
        if u["is_demo_profile"] or u["gender"] not in want:
            continue
        p = set(peers.get(u["id"], set()))
        c = len(p)
        for k in range(1, len(hist.get(u["id"], [])) // every + 1):
            v = mv[(u["id"], k)][1]
            if c >= k or not v:
                continue
            cands = [(cosine(v, dict(q["personality_vector"])), q["id"]) for q in pool
                     if q["gender"] == want[u["gender"]] and q["id"] not in p and q["id"] != u["id"]]
            if not cands:
                continue
            score, peer = min(cands, key=lambda t: (-round(t[0], 9), t[1]))
            out[(u["id"], k)] = (peer, score)
            p.add(peer)
            c += 1
    return out


def record_swipes(base: str) -> dict[str, str]:
    """Status per distinct request id, walking the batch in time order."""
    users = {u["id"] for u in load(base, "users")}
    memes = {m["id"] for m in load(base, "memes")}
    stored = {(s["user_id"], s["meme_id"]) for s in load(base, "swipes")}
    seen, reqs = set(), []
    for a in load(base, "swipe_attempts"):
        if a["id"] not in seen:
            seen.add(a["id"])
            reqs.append(a)
    reqs.sort(key=lambda a: (a["created_at"], a["id"]))
    out, accepted = {}, set(stored)
    for a in reqs:
        if a["meme_id"] is None or a["swipe_type"] not in ("like", "dislike"):
            out[a["id"]] = "invalid"
        elif a["user_id"] not in users or a["meme_id"] not in memes:
            out[a["id"]] = "unknown"
        elif (a["user_id"], a["meme_id"]) in accepted:
            out[a["id"]] = "duplicate"
        else:
            out[a["id"]] = "accepted"
            accepted.add((a["user_id"], a["meme_id"]))
    return out


def milestone_refresh(base: str, every: int = 20) -> dict[tuple[str, int], tuple[str, float]]:
    """New matches from accepting the request batch and walking newly crossed milestones."""
    status = record_swipes(base)
    tags = {m["id"]: clean_tags(m["tags"]) for m in load(base, "memes")}
    hist = defaultdict(list)
    for s in load(base, "swipes"):
        hist[s["user_id"]].append(s)
    n0 = {u: len(v) for u, v in hist.items()}
    added = {}
    for a in load(base, "swipe_attempts"):
        if status.get(a["id"]) == "accepted" and a["id"] not in added:
            added[a["id"]] = a
    for a in added.values():
        hist[a["user_id"]].append(a)
    users = load(base, "users")
    pool = [u for u in users if u["is_demo_profile"] and u["personality_vector"]]
    peers = defaultdict(set)
    for m in load(base, "matches"):
        peers[m["user1_id"]].add(m["user2_id"])
        peers[m["user2_id"]].add(m["user1_id"])
    want = {"male": "female", "female": "male"}
    out = {}
    for u in users:
        rows = sorted(hist.get(u["id"], []), key=lambda s: (s["created_at"], s["id"]))
        k0, k1 = n0.get(u["id"], 0) // every, len(rows) // every
        if k1 <= k0 or u["is_demo_profile"] or u["gender"] not in want:
            continue
        p = set(peers.get(u["id"], set()))
        c = len(p)
        for k in range(k0 + 1, k1 + 1):
            v = vector([(r["swipe_type"], tags.get(r["meme_id"], [])) for r in rows[:every * k]])
            if c >= k or not v:
                continue
            cands = [(cosine(v, dict(q["personality_vector"])), q["id"]) for q in pool
                     if q["gender"] == want[u["gender"]] and q["id"] not in p and q["id"] != u["id"]]
            if not cands:
                continue
            score, peer = min(cands, key=lambda t: (-round(t[0], 9), t[1]))
            out[(u["id"], k)] = (peer, score)
            p.add(peer)
            c += 1
    return out


def patch_profiles(base: str):
    """Statuses and the final users fields after applying every patch in order."""
    users = {u["id"]: dict(u) for u in load(base, "users")}
    seen, patches = set(), []
    for p in load(base, "profile_patches"):
        if p["id"] not in seen:
            seen.add(p["id"])
            patches.append(p)
    patches.sort(key=lambda p: (p["created_at"], p["id"]))
    status = {}
    for p in patches:
        u = users.get(p["user_id"])
        if u is None:
            status[p["id"]] = ("unknown_user", None)
            continue
        try:
            body = json.loads(p["body"])
        except Exception:
            body = None
        if not isinstance(body, dict):
            status[p["id"]] = ("rejected", None)
            continue
        if "age" in body:
            a = body["age"]
            if isinstance(a, bool) or not isinstance(a, (int, float)) or a != int(a) or not 18 <= a <= 120:
                status[p["id"]] = ("rejected", None)
                continue
            u["age"] = int(a)
        if body.get("gender") in ("male", "female"):
            u["gender"] = body["gender"]
        if "display_name" in body:
            d = body["display_name"]
            u["display_name"] = jtrim(d) if isinstance(d, str) else None
        if "avatar_url" in body:
            a = body["avatar_url"]
            if a is None or isinstance(a, str):
                u["avatar_url"] = a
        can = (isinstance(u["avatar_url"], str) and len(u["avatar_url"]) > 0 and u["age"] is not None
               and u["age"] >= 18 and u["gender"] in ("male", "female"))
        if can:
            u["profile_completed"] = True
        status[p["id"]] = ("applied", can)
    return status, users
