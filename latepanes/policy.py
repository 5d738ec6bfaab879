"""Window policy: window size, allowed lateness, early panes and dedup scope."""

from __future__ import annotations

from dataclasses import dataclass

MERCHANT_SCOPE = "merchant"
WINDOW_SCOPE = "window"


@dataclass(frozen=True)
class WindowPolicy:
    """How payments are windowed, deduplicated and judged late.

    ``window_seconds`` (W) is the tumbling window size; windows are aligned to
    the Unix epoch.  ``allowed_lateness_seconds`` (L) is how long after the
    window's end a record may still arrive: a record is too late when its
    arrival time is strictly after ``window_end + L``.  ``dedup_scope`` is
    ``"merchant"`` (an id counts once per merchant, across all time) or
    ``"window"`` (once per merchant and window).  ``early_delay_seconds`` is
    the tick of provisional panes; ``None`` turns them off.
    """

    window_seconds: int = 60
    allowed_lateness_seconds: int = 120
    deduplicate: bool = True
    dedup_scope: str = MERCHANT_SCOPE
    early_delay_seconds: int | None = 10

    def __post_init__(self) -> None:
        check_window_seconds(self.window_seconds)
        check_lateness_seconds(self.allowed_lateness_seconds)
        if self.dedup_scope not in (MERCHANT_SCOPE, WINDOW_SCOPE):
            raise ValueError(f"dedup_scope must be 'merchant' or 'window', not {self.dedup_scope!r}")
        if self.early_delay_seconds is not None and self.early_delay_seconds <= 0:
            raise ValueError("early_delay_seconds must be positive or None")

    @property
    def window_micros(self) -> int:
        return self.window_seconds * 1_000_000

    @property
    def lateness_micros(self) -> int:
        return self.allowed_lateness_seconds * 1_000_000




def check_window_seconds(window_seconds: int) -> None:
    if isinstance(window_seconds, bool) or not isinstance(window_seconds, int):
        raise TypeError("window_seconds must be an integer")
    if window_seconds <= 0:
        raise ValueError("window_seconds must be greater than zero")


def check_lateness_seconds(allowed_lateness_seconds: int) -> None:
    if isinstance(allowed_lateness_seconds, bool) or not isinstance(allowed_lateness_seconds, int):
        raise TypeError("allowed_lateness_seconds must be an integer")
    if allowed_lateness_seconds < 0:
        raise ValueError("allowed_lateness_seconds must not be negative")


DEFAULT_POLICY = WindowPolicy()
