"""Reference SQL: what each query returns, stated in plain SQL over the stored tables.

Each ``NAME.sql`` file beside this module answers the query ``NAME`` over
tables named ``business``, ``review``, ``reviewers``, ``feed_lines`` and ``events``. The
SQL is a specification used to test the Spark jobs, not part of them.
"""

from __future__ import annotations

from importlib import resources

# Streaming jobs that return what a stored-table job does.
STREAMED = {
    "stream_business_upsert": "merge_business_feed",
    "stream_categories_in_place": "categories_in_place",
    "stream_feed_summary": "batch_feed_summary",
    "stream_ratings_in_place": "ratings_in_place",
    "stream_review_append": "append_review_feed",
    "stream_top_rated": "top_rated_businesses",
}


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    folder = resources.files(__name__)
    texts = {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
    return texts | {name: texts[same] for name, same in STREAMED.items()}
