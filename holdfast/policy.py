"""Business rules of the membership programme, used as defaults throughout the package."""

from dataclasses import dataclass
from fractions import Fraction

# Lookback window for member metrics, in days before the as-of date.
LOOKBACK_DAYS = 365

# Visit bands, and the inclusive upper bounds on annual visits for the low and medium bands.
VISIT_BANDS = ("low", "medium", "high")
LOW_MAX_VISITS = 5
MEDIUM_MAX_VISITS = 19

# Spend tiers, and the annual spend percentile cutoffs for the tiers and the VIP programme.
TIERS = ("Gold", "Silver", "Bronze")
HIGH_VALUE_TIERS = ("Gold", "Silver")
SILVER_PERCENTILE = Fraction(50, 100)
GOLD_PERCENTILE = Fraction(85, 100)
VIP_PERCENTILE = Fraction(85, 100)

# Segment names, in ascending order of mean RFM score.
SEGMENT_NAMES = ("Hibernating", "At Risk", "Potential", "Loyal", "Champions")

# A member is at risk above this churn probability. Tuning searches thresholds from 0.30 to 0.69.
AT_RISK_THRESHOLD = 0.5
THRESHOLD_PERCENTS = range(30, 70)

# In dollars: the annual fee, and a retained member's value (fee plus incremental basket value).
ANNUAL_FEE = 65.0
RETAINED_VALUE = 130.0
# Assumed fraction of at-risk high-value members retained by targeted outreach.
WIN_BACK_RATE = 0.50

# Window in days for attributing a renewal to an offer and for suppressing repeat offers.
OFFER_DAYS = 90

SEED = 42


@dataclass(frozen=True)
class Scorecard:
    """Weights and bounds of the rule-based churn score."""

    base: float = 0.50
    card: float = -0.30
    low_visits: float = 0.35
    high_visits: float = -0.32
    spend: float = -0.10
    floor: float = 0.02
    ceiling: float = 0.98


SCORECARD = Scorecard()
# Clip the spend z-score at this limit so that high-spend trade customers do not dominate.
SPEND_Z_LIMIT = 2.0


@dataclass(frozen=True)
class Campaign:
    """A retention offer for at-risk members.

    ``eligible`` is a SQL predicate on the member columns and ``is_top_spender``. ``rate`` is
    the fraction of the audience that the offer is assumed to retain.
    """

    key: str
    action: str
    target_segment: str
    eligible: str
    rate: float
    rationale: str


# Ongoing campaigns with their dashboard labels, in priority order.
CAMPAIGNS = (
    Campaign(
        key="card",
        action="Credit Card Promotion",
        target_segment="At-Risk Non-Card Holders (Gold/Silver)",
        eligible="has_credit_card = 0 AND member_tier IN ('Gold', 'Silver')",
        rate=0.30,
        rationale="Members who carry the store card renew more often than those who do not.",
    ),
    Campaign(
        key="engagement",
        action="Engagement Campaign",
        target_segment="At-Risk Low-Frequency Visitors",
        eligible="visit_frequency = 'low'",
        rate=0.20,
        rationale="Members who seldom come in see little return on their fee, and let it lapse.",
    ),
    Campaign(
        key="vip",
        action="VIP Retention Program",
        target_segment="At-Risk Top 15% by Spend",
        eligible="is_top_spender",
        rate=0.40,
        rationale="Losing one of the largest accounts costs far more than a personal offer.",
    ),
)
