"""User-configurable settings: tab layouts, alert thresholds and message templates."""

from dataclasses import dataclass, field
from datetime import timedelta


@dataclass(frozen=True)
class DailyLayout:
    """Layout of a wide tab with one line per territory and one column per date.

    Positions are zero-based. ``ignore`` lists the characters stripped from a count before parsing.
    ``free_form_labels`` also accepts header labels such as ``Mar 3`` or ``28/2/2024``.
    """

    header_row: int = 3
    territory_position: int = 1
    first_date_position: int = 2
    max_dates: int = 65
    ignore: str = "+,"
    free_form_labels: bool = False


@dataclass(frozen=True)
class Measure:
    """A numeric column of a metrics tab, and the characters stripped before parsing it."""

    name: str
    position: int
    ignore: str = ","


@dataclass(frozen=True)
class MetricsLayout:
    """Layout of a tab with one line per territory and measures at fixed, zero-based positions."""

    first_row: int
    territory_position: int
    measures: tuple[Measure, ...]


DAILY_LAYOUT = DailyLayout()

# Column positions of the territory and its six cumulative measures on the home tab.
HOME_LAYOUT = MetricsLayout(
    first_row=3,
    territory_position=2,
    measures=(
        Measure("cases", 4),
        Measure("deaths", 8),
        Measure("recovered", 13),
        Measure("severe", 17),
        Measure("tested", 21),
        Measure("active", 24),
    ),
)

# An increase triggers an alert only if the count was last posted less than this long ago.
REVISION_WINDOW = timedelta(hours=1)

# A poll with more changes than this is treated as a bulk edit, and all its alerts are suppressed.
MAX_CHANGES = 10

# The sheet's optional tag is removed from messages longer than this many code points.
MAX_MESSAGE_LENGTH = 240


@dataclass(frozen=True)
class Wording:
    """The four alert message templates. Each may use ``{value}``, ``{total}`` and ``{place}``.

    A flag is added when the place name matches a country name. With ``flags_inside_names``, it is
    also added when the place name contains one, such as ``Avia (mainland)``.
    """

    first_case: str = "First case reported in {place}."
    one_more: str = "A new case reported today in {place}. Raises total to {total}."
    first_cases: str = "First {value} cases reported in {place}."
    several_more: str = (
        "{value} new cases reported today in {place}. Raises total to {total}."
    )
    flags_inside_names: bool = False


@dataclass(frozen=True)
class MonitorSettings:
    """Combined settings passed to the monitor's jobs."""

    daily_layout: DailyLayout = DAILY_LAYOUT
    home_layout: MetricsLayout = HOME_LAYOUT
    revision_window: timedelta = REVISION_WINDOW
    max_changes: int = MAX_CHANGES
    wording: Wording = field(default_factory=Wording)


DEFAULTS = MonitorSettings()

# Preset for sheets with free-form date labels and territory names.
LENIENT = MonitorSettings(
    daily_layout=DailyLayout(free_form_labels=True),
    wording=Wording(flags_inside_names=True),
)
