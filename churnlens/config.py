"""Run settings for the retention workload.

Everything the pipeline would otherwise hard-code lives here: the as-of
(snapshot) date, the churn window, risk thresholds, the RFM segment rules,
the recommended actions, the model features and the learner settings.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class SegmentRule:
    """One RFM segment rule: inclusive score ranges for R, F and M."""

    segment: str
    r: tuple[int, int] = (1, 5)
    f: tuple[int, int] = (1, 5)
    m: tuple[int, int] = (1, 5)


# The ordered segment rules; the first match names the segment.
# "Cannot Lose Them" sits after "At Risk", whose ranges contain it, so it is
# never reached with this order. The order is kept because the published
# segment summaries are built with it; pass another list to change it.
SEGMENT_RULES: tuple[SegmentRule, ...] = (
    SegmentRule("Champions", r=(4, 5), f=(4, 5), m=(4, 5)),
    SegmentRule("Loyal Customers", r=(3, 5), f=(3, 5), m=(3, 5)),
    SegmentRule("New Customers", r=(4, 5), f=(1, 2)),
    SegmentRule("Promising", r=(3, 5), f=(1, 2), m=(1, 2)),
    SegmentRule("Needs Attention", r=(3, 3), f=(3, 3)),
    SegmentRule("At Risk", r=(1, 2), f=(3, 5), m=(3, 5)),
    SegmentRule("Cannot Lose Them", r=(1, 2), f=(4, 5), m=(4, 5)),
    SegmentRule("Hibernating", r=(1, 2), f=(1, 2), m=(1, 2)),
    SegmentRule("Lost", r=(1, 1)),
    SegmentRule("Others"),
)

# Segment given to current customers without any purchase.
NON_BUYER_SEGMENT = "Hibernating"

# Recommended retention actions (exact texts shown on the dashboard).
ACTION_PRIORITY_WIN_BACK = "Priority win-back: personal outreach + loyalty offer"
ACTION_TARGETED_DISCOUNT = "Send targeted discount / re-engagement email"
ACTION_MONITOR = "Monitor + include in nurture campaign"
ACTION_UPSELL = "Upsell / referral program invite"
ACTION_STANDARD = "Standard engagement / newsletter"

# Segments whose high-risk customers get the personal win-back action.
PRIORITY_SEGMENTS = ("Champions", "Loyal Customers", "Cannot Lose Them")

# Spend quartile tiers, lowest first.
VALUE_TIERS = ("Bronze", "Silver", "Gold", "Platinum")
HIGH_VALUE_TIERS = ("Gold", "Platinum")

RISK_TIERS = ("High", "Medium", "Low")

# Model inputs, in the order the feature vector uses.
NUMERIC_FEATURES = (
    "age",
    "tenure_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "F_score",
    "M_score",
    "support_tickets_last_90d",
    "app_logins_last_30d",
    "email_open_rate",
    "avg_support_csat",
)
CATEGORICAL_FEATURES = ("gender", "region", "acquisition_channel")
FEATURES = NUMERIC_FEATURES + tuple(c + "_enc" for c in CATEGORICAL_FEATURES)

# Numeric features that can be missing and are filled with their median.
IMPUTED_FEATURES = (
    "age",
    "support_tickets_last_90d",
    "app_logins_last_30d",
    "email_open_rate",
    "avg_support_csat",
)

# Accepted spellings of the profile text columns (used by the quality report).
KNOWN_GENDERS = ("Female", "Male", "Non-binary")
KNOWN_REGIONS = ("Northeast", "Southeast", "Midwest", "Southwest", "Pacific")
KNOWN_CHANNELS = ("Search", "Paid Social", "Referral", "Affiliate", "Email", "Direct")
VALID_AGE = (18, 100)

MODEL_TREE = "decision_tree"
MODEL_BOOSTED = "boosted_trees"


@dataclass(frozen=True)
class TreeSettings:
    max_depth: int = 6
    min_rows_per_leaf: int = 20
    max_bins: int = 256


@dataclass(frozen=True)
class BoostingSettings:
    rounds: int = 200
    max_depth: int = 4
    learning_rate: float = 0.08
    row_sample: float = 0.9
    feature_sample: float = 0.9
    max_bins: int = 256


@dataclass(frozen=True)
class RetentionConfig:
    snapshot_date: _dt.date = _dt.date(2025, 12, 31)
    churn_window_days: int = 90
    high_risk_threshold: float = 0.66
    medium_risk_threshold: float = 0.33
    test_share: float = 0.25
    seed: int = 42
    segment_rules: tuple[SegmentRule, ...] = SEGMENT_RULES
    tree: TreeSettings = field(default_factory=TreeSettings)
    boosting: BoostingSettings = field(default_factory=BoostingSettings)
    # Relative rank error of the approximate quantile queries.
    approx_rank_error: float = 0.0005

    def with_snapshot(self, snapshot: _dt.date | str) -> "RetentionConfig":
        from dataclasses import replace

        if isinstance(snapshot, str):
            snapshot = _dt.date.fromisoformat(snapshot)
        return replace(self, snapshot_date=snapshot)


DEFAULT = RetentionConfig()
