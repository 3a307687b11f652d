"""tastegraph: preference analytics and matching on Apache Spark.

People swipe like or dislike on tagged items. From those swipes the library
builds a taste vector and an archetype for every user, matches users with a
pool of profiles by cosine similarity, samples feeds of unseen items, ingests
and tags landed feed pages, screens chat messages for contact details, and
derives inbox, streak and data-quality views.

Every job is a DataFrame transformation: inputs are DataFrames (or paths read
with explicit schemas), outputs are DataFrames that Spark plans and runs.
"""

__all__ = ["config", "session"]
