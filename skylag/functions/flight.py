"""Flight-level column expressions: delay classes, clock and calendar flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wall-clock time H:MM:SS or HH:MM:SS with hour 0-23.
VALID_TIME = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Arrival delay above this many minutes makes a flight "delayed".
DELAY_THRESHOLD_MINUTES = 15

DELAY_CATEGORIES = ["no delay", "minor", "moderate", "severe"]
TIMES_OF_DAY = ["morning", "afternoon", "evening", "night"]
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
ACCEPTED_FLIGHT_TYPES = ["domestic", "international"]
ACCEPTED_STATUSES = ["scheduled", "active", "landed", "cancelled", "unknown", "on_ground"]

# Home region: a state is domestic when it reports this country inside the box.
HOME_COUNTRY = "India"
HOME_LAT = (6.0, 38.0)
HOME_LON = (65.0, 100.0)

# Area of interest polled from the position feed (inclusive bounds).
AREA_LAT = (-10.0, 45.0)
AREA_LON = (45.0, 120.0)

# Risk bands of a delay probability and the message shown with each.
RISK_BANDS = [
    (0.3, "low", "Flight is likely to be on time"),
    (0.6, "medium", "Flight has moderate delay risk"),
    (None, "high", "Flight is likely to be delayed"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def departure_hour(time_text: Column | str) -> Column:
    """Hour of an ``H:MM:SS`` / ``HH:MM:SS`` time, NULL when not a valid time."""
    t = _col(time_text)
    return F.when(t.rlike(VALID_TIME),
                  F.regexp_extract(t, r"^(\d+):", 1).cast("int"))


def is_delayed(arrival_delay: Column | str) -> Column:
    """Arrival more than 15 minutes late (false for NULL)."""
    return F.coalesce(_col(arrival_delay) > DELAY_THRESHOLD_MINUTES, F.lit(False))


def delay_category(arrival_delay: Column | str) -> Column:
    d = _col(arrival_delay)
    return (F.when(d <= 0, "no delay")
            .when(d <= 15, "minor")
            .when(d <= 60, "moderate")
            .otherwise("severe"))


def time_of_day(hour: Column | str) -> Column:
    """5-11 morning, 12-16 afternoon, 17-20 evening, anything else night."""
    h = _col(hour)
    return (F.when(h.between(5, 11), "morning")
            .when(h.between(12, 16), "afternoon")
            .when(h.between(17, 20), "evening")
            .otherwise("night"))


def day_of_week(flight_date: Column | str) -> Column:
    """0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(_col(flight_date)) - 1).cast("int")


def is_weekend(flight_date: Column | str) -> Column:
    return F.coalesce(F.dayofweek(_col(flight_date)).isin(1, 7), F.lit(False))


def is_monsoon_season(flight_date: Column | str) -> Column:
    """June to September."""
    return F.coalesce(F.month(_col(flight_date)).between(6, 9), F.lit(False))


def hour_delay_factor(hour: Column | str) -> Column:
    """Delay risk multiplier by departure hour (NULL counts as off-peak)."""
    h = _col(hour)
    return (F.when(h.between(5, 7), F.lit(0.6))
            .when(h.between(8, 11), F.lit(0.8))
            .when(h.between(12, 15), F.lit(1.2))
            .when(h.between(16, 19), F.lit(1.5))
            .otherwise(F.lit(1.1)))


def classify_flight_type(country: Column | str, latitude: Column | str,
                         longitude: Column | str) -> Column:
    """``domestic`` for the home country inside the home box, else ``international``."""
    lat = F.coalesce(_col(latitude), F.lit(0.0))
    lon = F.coalesce(_col(longitude), F.lit(0.0))
    home = ((_col(country) == HOME_COUNTRY)
            & lat.between(*HOME_LAT) & lon.between(*HOME_LON))
    return F.when(F.coalesce(home, F.lit(False)), "domestic").otherwise("international")


def derive_flight_status(on_ground: Column | str, velocity: Column | str) -> Column:
    """``on_ground`` if set, else ``active`` above 50 m/s, else ``unknown``."""
    return (F.when(F.coalesce(_col(on_ground), F.lit(False)), "on_ground")
            .when(F.coalesce(_col(velocity) > 50, F.lit(False)), "active")
            .otherwise("unknown"))


def in_area(latitude: Column | str, longitude: Column | str) -> Column:
    return (_col(latitude).between(*AREA_LAT) & _col(longitude).between(*AREA_LON))


def time_of_day_code(time_of_day_col: Column | str) -> Column:
    """morning 0, afternoon 1, evening 2, night 3; anything else 0."""
    t = _col(time_of_day_col)
    return (F.when(t == "afternoon", 1).when(t == "evening", 2)
            .when(t == "night", 3).otherwise(0)).cast("int")


def flag(c: Column | str) -> Column:
    """Boolean as 0/1, NULL as 0."""
    return F.coalesce(_col(c).cast("int"), F.lit(0))


def risk_level(p: Column | str) -> Column:
    col = _col(p)
    (low_cut, low, _), (mid_cut, mid, _), (_, high, _) = RISK_BANDS
    return F.when(col < low_cut, low).when(col < mid_cut, mid).otherwise(high)


def risk_message(p: Column | str) -> Column:
    col = _col(p)
    (low_cut, _, low), (mid_cut, _, mid), (_, _, high) = RISK_BANDS
    return F.when(col < low_cut, low).when(col < mid_cut, mid).otherwise(high)


def rounded_probability(p: Column | str) -> Column:
    """A probability shown to four places, rounding ``p * 10000`` half to even.

    This follows the binary value of the double (0.12345 is stored slightly
    below the half and shows as 0.1234).
    """
    return F.rint(_col(p) * 10000.0) / 10000.0
