"""Settings shared by all stages of a pipeline run."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame

from pricecast.schemas import MEASURES

# Symbols may be given as a JSON or comma-separated string, a list, or a DataFrame with a
# ``symbol`` column.
Symbols = str | Sequence[str] | DataFrame

# Default run settings, and the maximum horizon that fits in five digits.
DEFAULT_SYMBOLS = ("AAPL", "MSFT", "TSLA")
DEFAULT_LOOKBACK_DAYS = 365
DEFAULT_HORIZON = 14
MAX_HORIZON = 99_999


def run_time(moment: datetime | None = None) -> datetime:
    """Return ``moment`` (default: now) as a naive UTC datetime, matching stored timestamps."""
    moment = moment or datetime.now(timezone.utc)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` if ``horizon`` is outside the range the forecast table supports."""
    if not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(f"horizon must be from 1 to {MAX_HORIZON}, not {horizon}")


@dataclass(frozen=True)
class RunSettings:
    """Configuration for the load, forecast and publish stages.

    The run timestamp is captured once, so every stage writes the same value and a retry can
    reuse the timestamp of the first attempt.

    Attributes:
        symbols: the symbols to process.
        run_ts: the run timestamp.
        lookback_days: calendar days of history before the run date to load and train on.
        horizon: days to predict after each series' last observation.
        method: a forecasting method name from :data:`pricecast.forecasting.METHODS`.
        on_error: ``skip`` excludes series that cannot be fitted; ``abort`` fails the run.
        model: the name to store the fitted model under.
        target: the numeric column of the price table to forecast.
        label: overrides the predictions' model name, otherwise derived from method and target.
    """

    symbols: Symbols = DEFAULT_SYMBOLS
    run_ts: datetime = field(default_factory=run_time)
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    horizon: int = DEFAULT_HORIZON
    method: str = "drift"
    on_error: str = "skip"
    model: str = "prices"
    target: str = "close"
    label: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "run_ts", run_time(self.run_ts))
        validate_horizon(self.horizon)
        if self.lookback_days < 1:
            raise ValueError(
                f"lookback_days must be at least 1, not {self.lookback_days}"
            )
        if self.on_error not in ("skip", "abort"):
            raise ValueError(
                f"on_error must be 'skip' or 'abort', not {self.on_error!r}"
            )
        if self.target not in MEASURES:
            raise ValueError(f"target must be one of {MEASURES}, not {self.target!r}")

    @property
    def window_start(self) -> date:
        """The inclusive start date of the lookback window."""
        return self.run_ts.date() - timedelta(days=self.lookback_days)

    @property
    def model_name(self) -> str:
        """The model name written to the forecast table; distinct per target by default."""
        suffix = "" if self.target == "close" else f"_{self.target}"
        return self.label or f"{self.method}{suffix}".upper()
