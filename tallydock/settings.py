"""Business configuration: report scope, provider file layouts and run defaults.

Every job takes these as arguments; the instances at the end of the module are only the defaults.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

# As-of time of the warehouse tables. Scheduled runs pass their own.
RUN_TIME = datetime(2024, 8, 21, 6, 0)
RUN_DATE = RUN_TIME.date()

HOME_COUNTRY = 1

# Sales channels: digital purchase and rental.
PURCHASE, RENTAL = CHANNELS = ("EST", "VOD")

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def _default_coverage() -> dict[str, tuple[int, ...]]:
    """Map each distributor to the source ids of the stores whose figures may be reported for it."""
    panel_source_ids = (1, 2, 3, 5, 6, 8, 9, 10, 11, 13, 14, 16, 18, 19)
    return {
        "HELIOR": panel_source_ids,
        **{f"MAJOR{number:02}": panel_source_ids for number in range(1, 11)},
        "PARVANE": (1, 3, 5, 6, 8, 9, 10, 13, 16, 18),
        "OUT": (),
    }


@dataclass(frozen=True)
class ReportScope:
    """Sales filters and store naming rules for the weekly film report."""

    country_id: int = HOME_COUNTRY
    start_day_id: int = 20210101
    first_release_year: int = 2021
    category: str = "Film"
    # Reported per store; all other distributors are aggregated under `market_store`.
    focus_distributor: str = "HELIOR"
    market_store: str = "ALL"
    coverage: Mapping[str, tuple[int, ...]] = field(default_factory=_default_coverage)
    # Stores covered for distributors not listed in `coverage`.
    other_coverage: tuple[int, ...] = (3, 10, 13, 16, 18)
    # Stores whose name contains the keyword (case-insensitive) are reported as one store.
    merged_store_keyword: str = "CANAL"
    merged_store: str = "CanalVOD"
    # The benchmark store, whose catalogue determines a title's genres.
    genre_source_id: int = 10
    # Aggregation windows for each title, in weeks after release.
    horizons: tuple[int, ...] = (8, 26, 52)


@dataclass(frozen=True)
class PivotLayout:
    """Labels used in the shops' pivot workbooks: Danish headers and English month rows."""

    label_heading: str = "Rækkemærkater"
    quantity_heading: str = "Antal"
    value_heading: str = "Nettobeløb"
    months: tuple[str, ...] = MONTH_NAMES
    grand_total: str = "Hovedtotal"
    # Summary sheets duplicate the brand sheets' figures. They are identified by exact name or by substring.
    summary_names: tuple[str, ...] = (
        "Jan",
        "Feb",
        "Mar",
        "Apr",
        "May",
        "June",
        "Jul",
        "Aug",
        "Sep",
        "Okt",
        "Nov",
        "Dec",
    )
    summary_keywords: tuple[str, ...] = ("Total", "total", "ttl")

    @property
    def markers(self) -> tuple[str, ...]:
        """The labels that mark the start of a block of rows."""
        return (*self.months, self.grand_total)

    def is_summary(self, sheet_name: str) -> bool:
        """Return whether the name identifies a summary sheet, which is skipped."""
        return sheet_name in self.summary_names or any(
            keyword in sheet_name for keyword in self.summary_keywords
        )


# Fixed-layout workbooks: the brand sheet names, the header row, and the year of
# each successive pair of quantity and value columns.
BRAND_SHEETS = (
    "Aurvel Month",
    " Brisane month",
    "Corvalle",
    "Delmyr ",
    "Èlvorra",
    "Fenn&Rokk",
)
FIXED_HEADER_ROW = 6
FIXED_YEARS = (2023, 2024)


@dataclass(frozen=True)
class RetailLayout:
    """Layout of the monthly outlet files: a banner row listing the outlets, a header row, then item rows."""

    separator: str = ","
    # A record containing one of these fields is the banner row.
    banner_keywords: tuple[str, ...] = ("DEPARTURES", "AHMEDABAD")
    # Banner fields that are not outlets.
    banner_fillers: tuple[str, ...] = ("", "TOTAL", "STOCK")
    # The outlets whose figures are loaded; the others are only registered.
    reporting_outlets: tuple[str, ...] = (
        "ARRIVAL",
        "ARRIVALS",
        "DEPARTURE",
        "DEPARTURES",
    )
    # Maps each required field to the header aliases that retailers use for it.
    headings: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "code": ("ITEM ID", "ITEM NUMBER", "ITEM CODE"),
            "name": ("DESCRIPTION", "NAME", "ITEM NAME"),
            "ean": ("BARCODE", "EAN CODE", "EAN"),
            "material": ("VENDOR CODE", "VAN CODE"),
            "volume": ("QTY",),
            "value": ("VALUE", "VALUE IN USD"),
            "stock": ("STOCK",),
        }
    )
    # Placeholder values that mean no stock or no sales.
    no_stock: tuple[str, ...] = ("", "0", "-")
    no_sales: tuple[str, ...] = ("", "0")
    # Per-source currency overrides, and the default for all other sources.
    currencies: Mapping[str, str] = field(default_factory=dict)
    currency_code: str = "USD"


# Stock is recorded against a copy of each outlet, under the retail source's name plus this suffix.
STOCK_SUFFIX = "_STOCK"

# A file's load id is this offset plus its file id, so it is stable across restarts and does not
# collide with the sequential load ids already in the warehouse.
LOAD_ID_OFFSET = 10**12

# Workbook deliveries have their own file and batch ids. The warehouse adds this offset to them, which
# avoids collisions with CSV file ids and lets a workbook supersede a CSV file for the same month.
WORKBOOK_ID_OFFSET = 2**62


@dataclass(frozen=True)
class VideoLayout:
    """Layout of the weekly operator files: a header row, then one record per week, shop and offer."""

    separator: str = ";"
    # Maps each required field to its column header.
    headings: Mapping[str, str] = field(
        default_factory=lambda: {
            "week": "SEMAINE",
            "shop": "BOUTIQUE",
            "title": "TITRE_OEUVRE",
            "studio": "STUDIO",
            "genre": "GENRE",
            "distribution": "LIBELLE_TYPE_DISTRIBUTION",
            "content_flavor": "QUALITE",
            "content_type": "CANAL",
            "volume": "VOLUMES",
            "value": "CA_TTC",
        }
    )
    # Maps shop aliases to canonical names.
    shop_spellings: Mapping[str, str] = field(
        default_factory=lambda: {
            "VL": "VELUNE_CINE",
            "STORE::VELUNE": "VELUNE_CINE",
            "ORMIA": "ORMIAVOD",
            "STORE::ORMIA": "ORMIAVOD",
        }
    )
    # Maps the operators' labels to sales channels.
    channel_labels: Mapping[str, str] = field(
        default_factory=lambda: {"ACHAT(EST)": PURCHASE, "LOCATION(DTR)": RENTAL}
    )
    country_id: int = HOME_COUNTRY


REPORT_SCOPE = ReportScope()
PIVOT_LAYOUT = PivotLayout()
RETAIL_LAYOUT = RetailLayout()
VIDEO_LAYOUT = VideoLayout()
