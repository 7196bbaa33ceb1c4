"""Registry of streaming jobs by name, with their streaming sources and static inputs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from rosterline.codes import MEMBER, VERSION_KEY
from rosterline.conform.model import ConformedModel
from rosterline.sources.scratch import materialize
from rosterline.streaming import conformed, monitors
from rosterline.streaming.live_table import LiveTable


class StreamJob(NamedTuple):
    """``build`` takes one stream per source, the inputs from ``static``, then the output path."""

    sources: tuple[str, ...]
    build: Callable[..., LiveTable]
    static: Callable[[ConformedModel], tuple] = lambda model: ()


def _materialize_members(model: ConformedModel) -> tuple[DataFrame]:
    """Materialize the member and version keys to avoid recomputing them for every micro-batch."""
    return (materialize(model.roster.select(MEMBER, VERSION_KEY)),)


STREAM_JOBS = {
    "members": StreamJob(
        ("member_history",),
        conformed.live_members,
        lambda model: (model.hcp, model.as_of),
    ),
    "spans": StreamJob(("plan_selection",), conformed.live_spans, _materialize_members),
    "exclusions": StreamJob(
        ("member_detail",), conformed.live_exclusion_flags, _materialize_members
    ),
    "assignments": StreamJob(
        ("member_provider", "member_history"), conformed.live_assignment_versions
    ),
    "placeholders": StreamJob(("plan_selection",), monitors.live_placeholder_counts),
    "activity": StreamJob(("member_history",), monitors.live_version_activity),
}
