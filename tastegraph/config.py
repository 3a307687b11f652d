"""Tunable constants of the taste, matching, feed and moderation jobs.

The defaults reproduce the behaviour of the swipe-and-match application the
library models. Jobs take a ``Config`` so a team can change a weight or a
threshold without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Weight of one tag occurrence on a liked and on a disliked item, as integer
# hundredths (+1 and -0.35). Sums stay exact; one division at the end.
LIKE_WEIGHT_CENTS = 100
DISLIKE_WEIGHT_CENTS = -35

# A profile is (re)computed every this many swipes.
MILESTONE_EVERY = 20

# A match is reported as confident at or above this cosine score.
MATCH_THRESHOLD = 0.7

# Scores are compared after rounding to this many decimals; ties go to the
# smaller peer id.
SCORE_DECIMALS = 9

# Feed: the newest this many items form the pool a feed is drawn from, and a
# feed holds between 1 and 20 items, 10 by default.
RECENT_ITEMS = 200
FEED_DEFAULT = 10
FEED_MIN = 1
FEED_MAX = 20

# Gender pairs that may be matched: (seeker gender, pool member gender).
ALLOWED_PAIRS = (("male", "female"), ("female", "male"))

# Archetype ids and their display titles.
ARCHETYPE_TITLES = {
    "chaos_goblin": "Chaos Goblin",
    "soft_meme_lord": "Soft Meme Lord",
    "dark_humor_wizard": "Dark Humor Wizard",
    "wholesome_bean": "Wholesome Bean",
}

# Title keyword rules for tagging ingested posts, in tag order: a post gets a
# tag when its lower-cased title contains any keyword as a substring.
KEYWORD_TAGS = (
    ("wholesome", ("wholesome", "heart", "love", "dog", "cat")),
    ("dark_humor", ("dark", "cursed", "edgy")),
    ("sarcasm", ("sarcasm", "irony", "satire")),
    ("politics", ("politic", "news", "world")),
    ("gaming", ("gaming", "gamer", "minecraft", "valorant")),
    ("anime", ("anime", "manga", "weeb")),
)
FALLBACK_TAG = "general"
SOURCE_TAG_DEFAULT = "reddit"
INGEST_CATEGORY = "reddit"
CURATED_CATEGORY_DEFAULT = "general"

# Image URL test for ingested posts: https scheme, and an image extension at
# the very end or the image host's name anywhere.
IMAGE_EXTENSIONS = ("png", "jpg", "jpeg", "gif", "webp")
IMAGE_HOST_MARK = "i.redd.it"

# Confidence bands of a stored match score.
CONFIDENCE_HIGH = 0.82
CONFIDENCE_MEDIUM = 0.68


@dataclass(frozen=True)
class Config:
    """Parameters shared by the jobs; defaults are the application's values."""

    like_cents: int = LIKE_WEIGHT_CENTS
    dislike_cents: int = DISLIKE_WEIGHT_CENTS
    milestone_every: int = MILESTONE_EVERY
    match_threshold: float = MATCH_THRESHOLD
    score_decimals: int = SCORE_DECIMALS
    allowed_pairs: tuple = ALLOWED_PAIRS
    recent_items: int = RECENT_ITEMS
    # Largest estimated pool size (bytes) that the matcher ships to every task
    # as a broadcast (a broadcast is assembled on the driver); a larger pool is
    # joined in blocks instead.
    broadcast_pool_bytes: int = 64 * 1024 * 1024
    # Pool rows per block, each searched by an index of its own.
    pool_block_rows: int = 200_000
    # Milestones of one user for which lists of candidates are kept when the pool
    # is too large to broadcast; more are walked among the members within reach.
    listed_steps: int = 512
    # Largest pool tag vocabulary for which reports on all pairs are scored
    # with unrolled dense columns; a larger vocabulary falls back to sparse map arithmetic.
    dense_vocab_max: int = 64
    # Time bucket that splits a heavy user's history for running counts.
    ordinal_bucket: str = "hour"
    # Swipes of one user whose milestone vectors are built in one place; a
    # longer history is cut into slices of about so many.
    history_slice: int = 100_000


DEFAULT = Config()
