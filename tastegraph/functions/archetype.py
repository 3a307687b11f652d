"""Archetype of a taste vector: four ordered rules and an arg-max fallback.

Missing tags weigh 0. Three blends of the tag weights decide the archetype:
chaos = (dark_humor + sarcasm + gaming) / 3, soft = (wholesome + sarcasm) / 2
and lean = (wholesome + animals + anime) / 3. The first rule that holds wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegraph.config import ARCHETYPE_TITLES


def _w(vector: Column, tag: str) -> Column:
    return F.coalesce(F.try_element_at(vector, F.lit(tag)), F.lit(0.0))


def archetype_id(vector: Column | str, empty_as: str | None = "soft_meme_lord") -> Column:
    """Archetype id of a ``map<string,double>`` column.

    ``empty_as`` is the id given to a null or empty vector (``None`` gives null).
    """
    v = F.col(vector) if isinstance(vector, str) else vector
    dark = _w(v, "dark_humor")
    wholesome = _w(v, "wholesome")
    sarcasm = _w(v, "sarcasm")
    gaming = _w(v, "gaming")
    animals = _w(v, "animals")
    anime = _w(v, "anime")
    politics = _w(v, "politics")
    chaos = (dark + sarcasm + gaming) / F.lit(3.0)
    soft = (wholesome + sarcasm) / F.lit(2.0)
    lean = (wholesome + animals + anime) / F.lit(3.0)

    # Fallback: the largest of four characters, the earliest on a tie.
    c_goblin = chaos + politics * F.lit(0.2)
    c_lord = soft
    c_wizard = dark + sarcasm * F.lit(0.5)
    c_bean = lean
    fallback = (F.when((c_goblin >= c_lord) & (c_goblin >= c_wizard) & (c_goblin >= c_bean), "chaos_goblin")
                .when((c_lord >= c_wizard) & (c_lord >= c_bean), "soft_meme_lord")
                .when(c_wizard >= c_bean, "dark_humor_wizard")
                .otherwise("wholesome_bean"))

    empty = F.coalesce(F.size(v) <= 0, F.lit(True))
    return (F.when(empty, F.lit(empty_as))
            .when((lean >= 0.45) & (wholesome >= dark) & (wholesome >= sarcasm * F.lit(0.9)), "wholesome_bean")
            .when((dark >= 0.5) & (dark >= wholesome) & (dark >= sarcasm * F.lit(0.85)), "dark_humor_wizard")
            .when((chaos >= 0.42) & ((gaming > 0.35) | (politics > 0.35) | (dark > 0.4)), "chaos_goblin")
            .when((soft >= 0.38) & (wholesome > 0.25) & (sarcasm > 0.25), "soft_meme_lord")
            .otherwise(fallback))


def archetype_title(archetype: Column | str) -> Column:
    """Display title of an archetype id ('dark_humor_wizard' -> 'Dark Humor Wizard')."""
    a = F.col(archetype) if isinstance(archetype, str) else archetype
    out = None
    for k, t in ARCHETYPE_TITLES.items():
        out = (F.when(a == k, t) if out is None else out.when(a == k, t))
    return out
