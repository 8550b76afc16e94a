"""Exact integer watermark tracking for a stream that arrives in deliveries."""

import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from milepost.sources.files import SharedPath

# No event time is earlier than this, so this watermark closes no windows.
MIN_WATERMARK = -(2**63)


@dataclass(frozen=True)
class WatermarkState:
    """The watermark state after a micro-batch.

    ``watermarks`` maps each of its deliveries, in order, to the maximum event time of all earlier
    deliveries. ``latest_time`` is the maximum event time seen so far, and ``closing_time`` is the
    watermark used to close windows.
    """

    watermarks: dict[str, int] = field(default_factory=dict)
    latest_time: int = MIN_WATERMARK
    closing_time: int = MIN_WATERMARK


class WatermarkTracker:
    """Persists one small ``WatermarkState`` per micro-batch in a folder.

    Deliveries within a micro-batch are ordered by a natural sort of their names. If they can span
    micro-batches (``in_parts``), the latest delivery closes no windows until the next one begins.
    """

    def __init__(self, folder: SharedPath, in_parts: bool) -> None:
        self._folder = folder
        self._in_parts = in_parts

    def reading(self, batch_id: int) -> WatermarkState:
        """Return the state after the given micro-batch, or the initial state for a negative ID."""
        return (
            WatermarkState(**self._path(batch_id).read_json())
            if batch_id >= 0
            else WatermarkState()
        )

    def has_read(self, batch_id: int) -> bool:
        """Return whether state has been saved for the micro-batch."""
        return self._path(batch_id).exists()

    def loads(self) -> list[int]:
        """Return the IDs of the micro-batches with saved state."""
        return self._folder.partition_numbers("load")

    def advance(self, batch_id: int, latest_times: Mapping[str, int]) -> None:
        """Advance the watermark by a micro-batch, given the maximum event time of each delivery."""
        previous_state = self.reading(batch_id - 1)
        carried_watermarks = dict.fromkeys(
            list(previous_state.watermarks)[-1:], previous_state.closing_time
        )
        watermarks = {}
        latest_time = previous_state.latest_time
        for delivery in dict.fromkeys(
            [*carried_watermarks, *sorted(latest_times, key=natural_order)]
        ):
            watermarks[delivery] = carried_watermarks.get(delivery, latest_time)
            latest_time = max(latest_time, latest_times.get(delivery, MIN_WATERMARK))
        closing_time = (
            max(watermarks.values(), default=MIN_WATERMARK)
            if self._in_parts
            else latest_time
        )
        self._path(batch_id).publish_json(
            asdict(WatermarkState(watermarks, latest_time, closing_time))
        )

    @property
    def has_ended(self) -> bool:
        """Whether the end of input has been marked."""
        return (self._folder / "end").exists()

    def end(self) -> int:
        """Permanently mark the end of input and return the last micro-batch ID plus one."""
        if not self.has_ended:
            (self._folder / "end").publish_json(len(self.loads()))
        return (self._folder / "end").read_json()

    def _path(self, batch_id: int) -> SharedPath:
        return self._folder / f"load={batch_id}"


def natural_order(name: str) -> list[str | int]:
    """Return a natural sort key; ``-`` is a minus sign only at the start or after ``=``."""
    parts = re.split(r"((?:(?<![^=])-)?[0-9]+)", name)
    return [int(part) if index % 2 else part for index, part in enumerate(parts)]
