"""Readers: delivery listings, feed lines, raw inbox files and master data."""

from cardsentry.sources.feeds import blacklist_lines, terminal_lines, transaction_lines
from cardsentry.sources.manifest import file_manifest, order_key, redelivered_files
from cardsentry.sources.master import owner_view
from cardsentry.sources.tables import FeedTables

__all__ = [
    "FeedTables",
    "blacklist_lines",
    "order_key",
    "owner_view",
    "terminal_lines",
    "transaction_lines",
]
