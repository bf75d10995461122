"""Column expressions for parsing and validating raw log event fields."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import array, col, sha2, to_json, unhex, when

from playmart.functions.times import LAST_MILLISECOND_OF_2099
from playmart.schema import EVENT_FIELDS

# Page and subscription tier values as they appear in the source logs.
PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
FREE = "free"
PAID = "paid"

# Maps event fields to snake_case column names, e.g. itemInSession to item_in_session.
EVENT_COLUMN_NAMES = {
    name: re.sub("(?=[A-Z])", "_", name).lower() for name in EVENT_FIELDS
}


def is_play() -> Column:
    return col("page") == PLAY_PAGE


def has_valid_time() -> Column:
    """True if ``ts`` is between 1970 and 2099, which rules out microsecond timestamps. Never null."""
    return col("ts").isNotNull() & col("ts").between(0, LAST_MILLISECOND_OF_2099)


def is_numeric_user_id(user_id: Column) -> Column:
    """True for 1 to 18 ASCII digits, which always fit in a bigint. Never null."""
    return user_id.isNotNull() & user_id.rlike(r"\A[0-9]{1,18}\z")


def has_valid_user() -> Column:
    return is_numeric_user_id(col("userId"))


def parse_user_id() -> Column:
    """Cast ``userId`` to bigint, so ``0042`` and ``42`` are the same user. Null if missing or invalid."""
    return when(has_valid_user(), col("userId").try_cast("bigint"))


def event_digest() -> Column:
    """Return a SHA-256 digest of the 18 event fields, which identifies an event at a tenth of its size."""
    # Adding zero normalizes -0.0 to 0.0, so equal values hash the same.
    fields = (
        col(name) + 0.0 if dtype == "double" else col(name)
        for name, dtype in EVENT_FIELDS.items()
    )
    return unhex(sha2(to_json(array(*(field.cast("string") for field in fields))), 256))


def play_rejection_reason() -> Column:
    """Return the reason a play is rejected from the fact table, or null for valid plays and non-play events."""
    return when(
        is_play(),
        when(~has_valid_time(), "bad_time").when(~has_valid_user(), "bad_user"),
    )
