"""Fixed values the jobs need: separators, airline and alliance lists, personas, preferences."""

from __future__ import annotations

# Leg separator inside the per-leg text columns, and its regular expression.
LEG_SEPARATOR = "||"
LEG_SEPARATOR_RE = r"\|\|"

# Alliances, seeded with these ids before airlines load.
ALLIANCES = [(1, "Star Alliance"), (2, "One World"), (3, "SkyTeam")]

# Airline name -> alliance name it belongs to (None: no alliance).
# The membership list spells the second alliance without its space.
AIRLINE_ALLIANCES = {
    "United": "Star Alliance",
    "Alaska Airlines": "OneWorld",
    "American Airlines": "OneWorld",
    "Delta": "SkyTeam",
    "JetBlue Airways": "SkyTeam",
    "Key Lime Air": None,
    "Frontier Airlines": None,
    "Boutique Air": None,
    "Sun Country Airlines": None,
    "Spirit Airlines": None,
    "Contour Airlines": None,
    "Cape Air": None,
    "Southern Airways Express": None,
    "Hawaiian Airlines": None,
    "Silver Airways": None,
}

# Airline name -> country. Any other name is "Unknown".
AIRLINE_COUNTRIES = {name: "United States" for name in AIRLINE_ALLIANCES}
UNKNOWN_COUNTRY = "Unknown"

# Traveller personas: business traveller, travel enthusiast, family holidaymaker.
BUSINESS = "商务旅行者"
PERSONAS = ["商务旅行者", "旅行发烧友", "家庭度假者"]
GENDERS = ["男", "女"]

# Preference values of the business persona and of everyone else, in PREFERENCE_FIELDS order.
# 不敏感 insensitive / 中等 medium; 直飞 direct / 不限 no limit; 商务舱 business / 经济舱 economy;
# 早班机 morning flight; 首选 first choice; 长途 long haul; 长距离 long distance; 任意 any.
BUSINESS_PREFERENCES = [
    "不敏感", "Delta", "直飞", "商务舱", "早班机", "首选", "Boeing 737-800", "长途", "长距离",
]
OTHER_PREFERENCES = ["中等", "任意", "不限", "经济舱", "不限", "首选", "任意", "不限", "不限"]

# Generated flight history: fixed route, duration and times around the as-of instant.
HISTORY_ROUTE = ("ATL", "BOS")
HISTORY_DURATION = "PT2H29M"
HISTORY_LEG_SECONDS = 7200
HISTORY_AIRLINE = "Delta"
BUSINESS_AIRCRAFT = "Boeing 737-800"
OTHER_AIRCRAFT = "Airbus A321"
FARE_MULTIPLIER = 1.2

# Model: hidden width, cosine clamp, training schedule.
HIDDEN = 64
COSINE_EPS = 1e-6
SEED = 42
