"""Parameters of the segmentation workload.

Every bound, factor and threshold the jobs use lives here as a frozen
dataclass with the workload's default, so a caller can change one value
without touching job code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The five clustering features, in the order the models use them.
FEATURES: tuple[str, ...] = (
    "recency",
    "frequency",
    "monetary",
    "customer_lifetime",
    "avg_purchase_interval",
)

# Feature names as published models spell them, mapped to our columns.
MODEL_FEATURE_COLUMNS: dict[str, str] = {
    "Recency": "recency",
    "Frequency": "frequency",
    "Monetary": "monetary",
    "Customer_Lifetime": "customer_lifetime",
    "Avg_Purchase_Interval": "avg_purchase_interval",
}


@dataclass(frozen=True)
class IngestRules:
    """Validity bounds of a purchase row; both ends are included."""

    start_date: dt.date = dt.date(2023, 1, 1)
    end_date: dt.date = dt.date(2024, 12, 31)
    min_units: int = 1
    max_units: int = 50
    min_price: float = 10.0
    max_price: float = 5000.0
    # Share of all sales that ingest may reject before a run stops.
    max_rejected: float = 0.05


@dataclass(frozen=True)
class UnitAdjustment:
    """Holiday, weekend and seasonal factors applied to raw units."""

    holiday_months: tuple[int, ...] = (12, 1)
    holiday_uplift: float = 0.3
    weekend_uplift: float = 0.2
    # Monday is 0, so Saturday and Sunday are above this weekday.
    last_weekday: int = 4
    q4_factor: float = 1.4
    summer_months: tuple[int, ...] = (6, 7, 8)
    summer_factor: float = 0.8
    min_units: float = 1.0
    max_units: float = 50.0


@dataclass(frozen=True)
class SequenceSplit:
    """How purchase numbering splits a customer's history into work units.

    A customer's purchases are numbered per (customer, day); a day holding
    more than ``max_rows_per_group`` rows is further cut into contiguous
    ranges of sale ids, so no single task ever numbers a hot customer's
    whole history.
    """

    max_rows_per_group: int = 2_000_000
    broadcast_max_rows: int = 200_000


@dataclass(frozen=True)
class KMeansParams:
    """k-means model selection defaults."""

    k: int = 4
    restarts: int = 10
    max_iter: int = 300
    # Squared centre shift below which a run counts as converged.
    tol: float = 0.0
    seed: int = 42
    max_clusters: int = 10
    silhouette_ks: tuple[int, ...] = (2, 3, 4, 5, 6, 7)
    min_k: int = 4


@dataclass(frozen=True)
class StrategyLabels:
    """Targeting strategy texts, in rule order, and the rule thresholds."""

    high_value: str = "High-Value Loyal: VIP treatment, exclusive offers"
    frequent: str = "Frequent Buyer: Subscription models, volume discounts"
    inactive: str = "Inactive: Re-engagement campaigns, discounts"
    moderate: str = "Moderate Buyer: Cross-sell promotions, loyalty programs"
    loyal_max_recency: float = 60.0
    inactive_min_recency: float = 180.0
    monetary_quantile: float = 0.75
    frequency_quantile: float = 0.5


@dataclass(frozen=True)
class Dates:
    """Dates that anchor features and the temporal validation split."""

    as_of: dt.date = dt.date(2024, 12, 31)
    split_month: str = "2024-07"
    train_as_of: dt.date = dt.date(2024, 6, 30)
    # Arrival time separating the first load from the incremental merge.
    merge_cutoff: dt.datetime = dt.datetime(2024, 7, 1, 0, 0)


@dataclass(frozen=True)
class Keys:
    """Offsets of the star schema's surrogate keys."""

    product_base: int = 1000
    region_base: int = 2000
    customer_base: int = 3000


@dataclass(frozen=True)
class Settings:
    """All parameters of one segmentation run."""

    rules: IngestRules = field(default_factory=IngestRules)
    adjustment: UnitAdjustment = field(default_factory=UnitAdjustment)
    sequence: SequenceSplit = field(default_factory=SequenceSplit)
    kmeans: KMeansParams = field(default_factory=KMeansParams)
    strategy: StrategyLabels = field(default_factory=StrategyLabels)
    dates: Dates = field(default_factory=Dates)
    keys: Keys = field(default_factory=Keys)


DEFAULT = Settings()
