"""Network constants and shared job parameters."""

from dataclasses import dataclass

# Rao per TAO (or per alpha), and the network-wide daily TAO emission.
RAO_PER_TAO = 1_000_000_000
TAO_EMISSION_PER_DAY = 3600

# Lookback periods for weekly and monthly returns, in daily rows.
WEEK_ROWS = 7
MONTH_ROWS = 30


@dataclass(frozen=True)
class MetricSettings:
    """Parameters for the daily metrics.

    Attributes:
        zscore_window: number of preceding daily rows used as the baseline for the flow z-score.
        alpha_emission_per_day: daily alpha emission per subnet, which inflows have to absorb.
    """

    zscore_window: int = 30
    alpha_emission_per_day: float = 14400

    def __post_init__(self) -> None:
        if self.zscore_window < 1:
            raise ValueError(
                f"zscore_window must be at least 1, got {self.zscore_window}"
            )

    @property
    def context_rows(self) -> int:
        """The lookback, in daily rows, needed to compute a row's metrics."""
        return max(MONTH_ROWS, self.zscore_window)


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for the three standard alert rules.

    Attributes:
        flow_z: minimum absolute flow z-score that triggers an alert.
        price_drop: maximum weekly return that triggers an alert.
        dereg_within: maximum deregistration risk rank that triggers an alert.
    """

    flow_z: float = 2.5
    price_drop: float = -0.15
    dereg_within: int = 5


DEFAULT_METRICS = MetricSettings()
DEFAULT_THRESHOLDS = AlertThresholds()
