"""Job parameters, validated up front rather than when the first row arrives."""

from dataclasses import dataclass

from milepost.road import HOUR

_BIGINT_RANGE = range(-(2**63), 2**63)


def require_integers(**values: int) -> None:
    """Raise ``ValueError`` unless every value is a signed 64-bit integer."""
    for name, value in values.items():
        if (
            isinstance(value, bool)
            or not isinstance(value, int)
            or value not in _BIGINT_RANGE
        ):
            raise ValueError(
                f"{name} must be a whole number within 64 bits, not {value!r}"
            )


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` unless every value is a positive integer."""
    require_integers(**values)
    for name, value in values.items():
        if value <= 0:
            raise ValueError(f"{name} must be above zero, not {value}")


def require_multiple(seconds: int, **values: int) -> None:
    """Raise ``ValueError`` unless every value is a positive multiple of ``seconds``."""
    require_positive(seconds=seconds, **values)
    for name, value in values.items():
        if value % seconds:
            raise ValueError(
                f"{name} must be a multiple of {seconds} seconds, not {value}"
            )


@dataclass(frozen=True)
class SpeedCheck:
    """Settings for detecting speeders: vehicles whose mean speed in a window exceeds the limit.

    The monitored segment range is inclusive at both ends, and a reversed range is empty.
    """

    start_segment: int
    end_segment: int
    window_seconds: int
    speed_limit: int

    def __post_init__(self) -> None:
        require_integers(
            start_segment=self.start_segment,
            end_segment=self.end_segment,
            speed_limit=self.speed_limit,
        )
        require_positive(window_seconds=self.window_seconds)


CENTRE_SPEED_CHECK = SpeedCheck(
    start_segment=40, end_segment=60, window_seconds=HOUR, speed_limit=60
)
