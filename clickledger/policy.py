"""The shop's marketing rules and planning assumptions."""

# Channels that run campaigns; only their visits are eligible for attribution and discounts.
PAID_CHANNELS = ("paid_search", "email", "paid_social")

# Discounts a campaign may offer, as fractions of the list price.
DISCOUNT_TIERS = (0.0, 0.05, 0.10, 0.15, 0.20, 0.25)

# The channel plan and catalogue are seed data for a new warehouse. Per channel: session share,
# base conversion rate, price elasticity, and typical visit duration (seconds) and page count.
CHANNEL_PLAN = (
    ("organic_search", 0.28, 0.032, -0.9, 180, 4.0),
    ("paid_search", 0.22, 0.058, -1.4, 120, 3.0),
    ("email", 0.18, 0.071, -2.1, 210, 5.0),
    ("social_organic", 0.14, 0.021, -0.7, 90, 2.0),
    ("paid_social", 0.10, 0.044, -1.6, 100, 3.0),
    ("direct", 0.05, 0.039, -1.0, 240, 6.0),
    ("referral", 0.03, 0.027, -0.8, 150, 3.0),
)

# Per product: list price in dollars and category.
CATALOGUE = (
    ("analytics_pro", 199.0, "software"),
    ("data_starter", 49.0, "software"),
    ("consulting_hour", 150.0, "services"),
    ("training_bundle", 89.0, "education"),
    ("api_access", 29.0, "software"),
)

# Planned shares of sessions by device and country, and of orders by quantity.
DEVICE_SHARES = {"desktop": 0.52, "mobile": 0.38, "tablet": 0.10}
COUNTRY_SHARES = {
    "KE": 0.20,
    "NG": 0.15,
    "ZA": 0.12,
    "GH": 0.08,
    "US": 0.12,
    "GB": 0.08,
    "IN": 0.07,
    "CA": 0.06,
    "AU": 0.06,
    "DE": 0.06,
}
QUANTITY_SHARES = {1: 0.75, 2: 0.18, 3: 0.07}

# Lower and upper bounds for a planned conversion rate.
CVR_FLOOR = 0.005
CVR_CEILING = 0.95

# Planned engagement: defaults for channels without a plan, and multipliers for converted sessions.
DEFAULT_DURATION_S = 150
DEFAULT_PAGES = 3
CONVERTED_DURATION_FACTOR = 1.6
CONVERTED_PAGES_FACTOR = 1.4

# Expected gross margin range, as a percentage of revenue.
MARGIN_BAND_PCT = (55, 75)

# Maximum number of slogan characters in a campaign's display name.
SLOGAN_LENGTH = 40
