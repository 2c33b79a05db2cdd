"""Helpers that build staged CSV files from Python rows."""

import csv
import io

from chalkline.plans.feeds.records import Feed
from tests.support.tables import day


def format_csv(*records: list) -> str:
    """Serialize the records using the feeds' CSV dialect."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    return buffer.getvalue()


def make_stage_file(
    feed_name: str, file_stem: str, content: str, at: float = 0
) -> dict:
    """Build a ``stage_files`` row."""
    return {
        "path": f"{feed_name}/{file_stem}.csv",
        "feed": feed_name,
        "modified_at": day(at),
        "content": content,
    }


def make_feed_file(feed: Feed, file_stem: str, rows: list[dict], at: float = 0) -> dict:
    """Build a ``stage_files`` row for a CSV file with the feed's header and one record per input row."""
    columns = feed.schema.names
    return make_stage_file(
        feed.name,
        file_stem,
        format_csv(columns, *([row.get(column) for column in columns] for row in rows)),
        at,
    )
