"""Column rules for profile display: masked emails, labels, grades, progress."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegraph.config import CONFIDENCE_HIGH, CONFIDENCE_MEDIUM, MILESTONE_EVERY
from tastegraph.functions.text import utrim

MIDDLE_DOTS = "···"


def masked_email(email: Column | str) -> Column:
    """Hide the local part of an email: 'ab*' style for short, 'ab···' for long.

    Splits on '@' and uses the first two parts; with no '@' or an empty domain
    the input is returned as is.
    """
    e = F.col(email) if isinstance(email, str) else email
    parts = F.split(e, "@", -1)
    local = F.get(parts, 0)
    domain = F.get(parts, 1)
    masked_local = (F.when(F.length(local) == 0, F.lit("*"))
                    .when(F.length(local) <= 2, F.concat(F.substring(local, 1, 1), F.lit("*")))
                    .otherwise(F.concat(F.substring(local, 1, 2), F.lit(MIDDLE_DOTS))))
    return (F.when(domain.isNull() | (F.length(domain) == 0), e)
            .otherwise(F.concat(masked_local, F.lit("@"), domain)))


def display_label(display_name: Column | str, email: Column | str, fallback: str = "Your match") -> Column:
    """Trimmed display name, else the masked email, else ``fallback``."""
    n = utrim(F.col(display_name) if isinstance(display_name, str) else display_name)
    e = F.col(email) if isinstance(email, str) else email
    return (F.when(F.length(n) > 0, n)
            .when(F.length(e) > 0, masked_email(e))
            .otherwise(F.lit(fallback)))


def confidence(score: Column | str) -> Column:
    """Confidence band of a match score: High, Medium, Exploratory or Unknown."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull(), "Unknown")
            .when(s >= CONFIDENCE_HIGH, "High")
            .when(s >= CONFIDENCE_MEDIUM, "Medium")
            .otherwise("Exploratory"))


def overlap_pct(score: Column | str) -> Column:
    """Score as a whole percent, halves rounded up on the double product.

    0.285 gives 28 because 0.285 * 100 is 28.4999... in double precision.
    """
    s = F.col(score) if isinstance(score, str) else score
    return F.round(s * F.lit(100.0), 0).cast("int")


def progress_fields(n: Column | str, every: int = MILESTONE_EVERY) -> dict[str, Column]:
    """Calibration progress toward the next milestone for a swipe count ``n``."""
    c = F.col(n) if isinstance(n, str) else n
    block = F.floor(c / F.lit(every)).cast("long")
    rem = F.pmod(c, F.lit(every))
    progress = F.when((c > 0) & (rem == 0), F.lit(100.0)).otherwise(rem / F.lit(float(every)) * F.lit(100.0))
    return {
        "progress": progress,
        "next_milestone": (block + 1) * every,
        "phase": F.when(c < every, F.lit("Calibration 1")).otherwise(F.concat(F.lit("Refinement "), block.cast("string"))),
    }
