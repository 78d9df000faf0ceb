"""Reading the register's tables and the versioned roster store."""

from rollbook.sources.store import RosterStore, RosterVersion
from rollbook.sources.tables import (
    read_change_log,
    read_counter,
    read_lookup_keys,
    read_roster,
    read_search_terms,
    read_table,
    read_web_requests,
)

__all__ = [
    "RosterStore",
    "RosterVersion",
    "read_change_log",
    "read_counter",
    "read_lookup_keys",
    "read_roster",
    "read_search_terms",
    "read_table",
    "read_web_requests",
]
