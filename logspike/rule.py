"""Spike detection settings."""

from dataclasses import dataclass

from logspike.functions.clock import DAY

WINDOW_SECONDS = 300

# Margin by which a floating-point value must exceed a threshold, so that rounding differences
# from summation order never change whether an alert fires.
TOLERANCE = 1e-9


def validate_window(seconds: int) -> None:
    """Require a positive window length that divides a day evenly, so daily slots do not drift."""
    if seconds <= 0 or DAY % seconds:
        raise ValueError(f"a window must divide a day evenly; got {seconds} seconds")


@dataclass(frozen=True)
class AlertRule:
    """A window triggers an alert when its count is strictly above ``factor`` times the baseline.

    Streaming jobs close a window on seeing a request ``delay_seconds`` (the watermark delay) past
    its end.
    """

    window_seconds: int = WINDOW_SECONDS
    factor: float = 4.0
    delay_seconds: int = 30

    def __post_init__(self) -> None:
        validate_window(self.window_seconds)
        if not self.factor > 0:
            raise ValueError(f"the factor must be positive; got {self.factor}")
        if self.delay_seconds < 0:
            raise ValueError(
                f"the delay must not be negative; got {self.delay_seconds}"
            )


STANDARD_RULE = AlertRule()
