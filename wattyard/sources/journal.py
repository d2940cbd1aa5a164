"""Write-ahead journal that keeps a table consistent while its date partitions are compacted.

Spark overwrites a partition by deleting its folder and then moving the new one in. To survive a crash between the
two, the compacted partitions are first written in full to a hidden journal inside the table. Until a partition has
been swapped in and marked as compacted, it is read from the journal.
"""

from __future__ import annotations

import hashlib

from wattyard.sources.files import Folder

PARTITION_PREFIX = "event_date="
JOURNAL_PREFIX = "_thinning"
COMPLETE_MARKER = "_complete"
APPLIED_MARKER = "_applied"


def days(folder: Folder) -> list[str]:
    """Return the date partition folder names in a table or journal."""
    return [name for name in folder.names() if name.startswith(PARTITION_PREFIX)]


def get_compaction_marker_name(partition: Folder) -> str:
    """Return a partition's compaction marker name. It hashes the data file names, so late rows invalidate it."""
    return f"_thinned-{hashlib.sha256(' '.join(partition.data_files()).encode()).hexdigest()[:16]}"


def is_compacted(partition: Folder) -> bool:
    return get_compaction_marker_name(partition) in partition.names()


def list_pending_journals(table: Folder) -> list[Folder]:
    """Return the journals that are fully written but not yet fully applied."""
    journals = [
        table.child(name) for name in table.names() if name.startswith(JOURNAL_PREFIX)
    ]
    return [
        journal
        for journal in journals
        if COMPLETE_MARKER in journal.names() and APPLIED_MARKER not in journal.names()
    ]


def resolve_partition_paths(table: Folder) -> dict[str, str]:
    """Map each partition name to the path of its complete data, in either the table or a pending journal."""
    paths = {partition: f"{table.path}/{partition}" for partition in days(table)}
    for journal in list_pending_journals(table):
        paths |= {
            partition: f"{journal.path}/{partition}"
            for partition in days(journal)
            if not is_compacted(table.child(partition))
        }
    return paths
