"""Compaction and retention for the link change log."""

import datetime

from linkrank.jobs.quarantine import set_aside
from linkrank.operators.changes import is_change, retained_changes
from linkrank.scratch import scratch_scope, stage_table
from linkrank.sources.versions import VersionStore


@scratch_scope()
def shrink_change_log(
    log: VersionStore, cutoff: datetime.datetime, quarantine: VersionStore
) -> list[str]:
    """Compact the log by removing changes superseded before ``cutoff``, then expire older versions.

    Invalid change records are written to ``quarantine`` first. The new version is published in a single commit,
    which is skipped if no rows would be removed. Returns the superseded folders that ``VersionStore.expire``
    leaves for their owner to clean up.
    """
    feed = log.latest()
    set_aside(quarantine, feed.filter(~is_change()), ["change_id"])
    retained = stage_table(retained_changes(feed, cutoff))
    if retained.rows < feed.count():
        log.publish(retained.table)
    return log.expire(before=max(log.numbers(), default=0))
