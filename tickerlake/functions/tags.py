"""Message tags (`price_3`) and the landing file names made of them (`message_price_3.json`).

Only the five feeds and a plain chunk number make a tag, so a tag from the wire is safe to use in a path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.model.feeds import FEEDS

_TAG_PATTERN = rf"({'|'.join(FEEDS)})_([1-9][0-9]{{0,17}})"


def make_tag(feed: Column | str, chunk: Column | str) -> Column:
    return F.concat_ws("_", feed, chunk)


def make_landing_file_name(tag: Column | str) -> Column:
    return F.format_string("message_%s.json", tag)


def landing_file_prefix(feed: str) -> str:
    """Return the file name prefix of a feed's landing files."""
    return f"message_{feed}_"


def parse_tag(tag: Column) -> dict[str, Column]:
    """Extract `feed` and `chunk` from a tag. Both are null if the tag is invalid."""
    return _extract_feed_and_chunk(tag, rf"^{_TAG_PATTERN}\z")


def parse_landing_file_name(file_name: Column) -> dict[str, Column]:
    """Extract `feed` and `chunk` from a landing file name. Both are null if the name is invalid."""
    return _extract_feed_and_chunk(file_name, rf"^message_{_TAG_PATTERN}\.json\z")


def _extract_feed_and_chunk(text: Column, pattern: str) -> dict[str, Column]:
    matched_text = F.when(text.rlike(pattern), text)
    return {
        "feed": F.regexp_extract(matched_text, pattern, 1),
        "chunk": F.regexp_extract(matched_text, pattern, 2).cast("bigint"),
    }
