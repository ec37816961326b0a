"""Per-group functions of the streaming jobs.

They run in Python workers.  The module is pickled by value, so workers need
only pandas and Arrow, not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Columns of a typed feed row, in order.
FEED_ROW_COLUMNS = (
    "seq_no",
    "received_at",
    "review_id",
    "user_id",
    "book_id",
    "rating",
    "review_text",
    "date_added",
    "date_updated",
    "n_votes",
)


def first_deliveries(lines: pa.Table) -> pa.Table:
    """The lowest-seq_no row of each distinct line."""
    lines = lines.sort_by("seq_no")
    first = ~lines.select(["_line_key"]).to_pandas().duplicated()
    return lines.filter(pa.array(first))


# Time after its first delivery in which a change of a review counts as early.
EARLY_MICROS = 168 * 3_600_000_000


def early_edits(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit later lines of a review that arrive within a week of its first delivery.

    The state is the first line's seq_no, arrival and rating; once the week is
    over the rating goes, and the rest only tells that the review is known.
    """
    if state.hasTimedOut:
        first_seq, first_at, _ = state.get
        state.update((first_seq, first_at, None))
        return
    # Most reviews come once: plain values, and a frame only where there is something to tell.
    columns = ("seq_no", "micros", "rating")
    lines = [line for pdf in batches for line in zip(*(pdf[name].tolist() for name in columns))]
    lines = sorted(((seq, at, None if pd.isna(rating) else int(rating)) for seq, at, rating in lines), key=lambda line: line[0])
    if not state.exists:
        first, *lines = lines
        state.update(first)
        week_over = (first[1] + EARLY_MICROS) // 1000 + 1
        if week_over > state.getCurrentWatermarkMs():
            state.setTimeoutTimestamp(week_over)
    if not lines:
        return
    first_seq, first_at, first_rating = state.get
    early = [(seq, rating) for seq, at, rating in lines if at <= first_at + EARLY_MICROS]
    if early:
        yield pd.DataFrame(
            {
                "review_id": key[0],
                "first_seq_no": first_seq,
                "seq_no": [seq for seq, _ in early],
                "first_rating": pd.array([first_rating] * len(early), "Int32"),
                "rating": pd.array([rating for _, rating in early], "Int32"),
            }
        )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
