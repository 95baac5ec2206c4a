"""The ticket-sales warehouse: landed file layouts, staging tables and the star schema.

Seven datasets land as delimited files under ``stage/tickets/<dataset>/``;
sales files are tab-delimited and the rest use ``|``. Each loads into a typed
staging table. Events files are all-or-nothing: one bad line leaves the whole
file out. The star schema has four dimensions (venue, category, users, date)
and three facts (events, listings, sales) that resolve their parents' keys.
"""

from __future__ import annotations

from stardeck.operators.star import Lookup, StarTable
from stardeck.sources.landed import Field, LandedDataset

# Declared column layouts of the landed files, by position, with the NOT NULL
# columns and the declared text lengths of the staging tables.
SALES = LandedDataset(
    "sales",
    "sales_stg",
    "\t",
    (
        Field("salesid", "bigint", True),
        Field("listid", "bigint", True),
        Field("sellerid", "bigint", True),
        Field("buyerid", "bigint", True),
        Field("eventid", "bigint", True),
        Field("dateid", "bigint", True),
        Field("qtysold", "bigint", True),
        Field("pricepaid", "decimal"),
        Field("commission", "decimal"),
        Field("saletime", "timestamp"),
    ),
)

LISTINGS = LandedDataset(
    "listings",
    "listings_stg",
    "|",
    (
        Field("listid", "bigint", True),
        Field("sellerid", "bigint", True),
        Field("eventid", "bigint", True),
        Field("dateid", "bigint", True),
        Field("numtickets", "bigint", True),
        Field("priceperticket", "decimal"),
        Field("totalprice", "decimal"),
        Field("listtime", "timestamp"),
    ),
)

# The ten preference flags of a user, in table order, with the genre each names.
USER_FLAGS = (
    ("likesports", "sports"),
    ("liketheatre", "theatre"),
    ("likeconcerts", "concerts"),
    ("likejazz", "jazz"),
    ("likeclassical", "classical"),
    ("likeopera", "opera"),
    ("likerock", "rock"),
    ("likevegas", "vegas"),
    ("likebroadway", "broadway"),
    ("likemusicals", "musicals"),
)

USERS = LandedDataset(
    "users",
    "users_stg",
    "|",
    (
        Field("userid", "bigint", True),
        Field("username", "text", max_len=8),
        Field("firstname", "text", max_len=30),
        Field("lastname", "text", max_len=30),
        Field("city", "text", max_len=30),
        Field("state", "text", max_len=2),
        Field("email", "text", max_len=100),
        Field("phone", "text", max_len=14),
        *(Field(flag, "flag") for flag, _ in USER_FLAGS),
    ),
)

EVENTS = LandedDataset(
    "events",
    "events_stg",
    "|",
    (
        Field("eventid", "bigint", True),
        Field("venueid", "bigint", True),
        Field("catid", "bigint", True),
        Field("dateid", "bigint", True),
        Field("eventname", "text", max_len=200),
        Field("starttime", "timestamp"),
    ),
    skip_file_on_error=True,
)

VENUE = LandedDataset(
    "venue",
    "venue_stg",
    "|",
    (
        Field("venueid", "bigint", True),
        Field("venuename", "text", max_len=100),
        Field("venuecity", "text", max_len=30),
        Field("venuestate", "text", max_len=2),
        Field("venueseats", "bigint"),
    ),
)

CATEGORY = LandedDataset(
    "category",
    "category_stg",
    "|",
    (
        Field("catid", "bigint", True),
        Field("catgroup", "text", max_len=10),
        Field("catname", "text", max_len=10),
        Field("catdesc", "text", max_len=50),
    ),
)

DATE = LandedDataset(
    "date",
    "date_stg",
    "|",
    (
        Field("dateid", "bigint", True),
        Field("caldate", "date", True),
        Field("day", "text", True, 3),
        Field("week", "bigint", True),
        Field("month", "text", True, 5),
        Field("qtr", "text", True, 5),
        Field("year", "bigint", True),
        Field("holiday", "flag"),
    ),
)

# Load order used by full runs: reference data, then users, then the facts.
DATASETS = (VENUE, CATEGORY, USERS, DATE, EVENTS, LISTINGS, SALES)
DATASET_BY_NAME = {ds.name: ds for ds in DATASETS}
DATASET_BY_TABLE = {ds.table: ds for ds in DATASETS}
STAGING_TABLES = tuple(ds.table for ds in DATASETS)

VENUE_DIM = StarTable(
    "venue_dim",
    "venue_stg",
    "venueid",
    "venue_key",
    ("venue_key", "venueid", "venuename", "venuecity", "venuestate", "venueseats"),
)
CATEGORY_DIM = StarTable(
    "category_dim",
    "category_stg",
    "catid",
    "category_key",
    ("category_key", "catid", "catgroup", "catname", "catdesc"),
)
USERS_DIM = StarTable(
    "users_dim",
    "users_stg",
    "userid",
    "user_key",
    (
        "user_key",
        "userid",
        "username",
        "firstname",
        "lastname",
        "city",
        "state",
        "email",
        "phone",
        *(flag for flag, _ in USER_FLAGS),
    ),
)
DATE_DIM = StarTable(
    "date_dim",
    "date_stg",
    "dateid",
    "date_key",
    ("date_key", "dateid", "caldate", "day", "week", "month", "qtr", "year", "holiday"),
)
EVENTS_FACT = StarTable(
    "events_fact",
    "events_stg",
    "eventid",
    "event_key",
    ("event_key", "venue_key", "category_key", "date_key", "eventid", "eventname", "starttime"),
    (
        Lookup("venue_key", "venueid", "venue_stg"),
        Lookup("category_key", "catid", "category_stg"),
        Lookup("date_key", "dateid", "date_stg"),
    ),
)
LISTINGS_FACT = StarTable(
    "listings_fact",
    "listings_stg",
    "listid",
    "list_key",
    (
        "list_key",
        "listid",
        "seller_key",
        "event_key",
        "date_key",
        "numtickets",
        "priceperticket",
        "totalprice",
        "listtime",
    ),
    (
        Lookup("seller_key", "sellerid", "users_stg"),
        Lookup("event_key", "eventid", "events_stg"),
        Lookup("date_key", "dateid", "date_stg"),
    ),
)
SALES_FACT = StarTable(
    "sales_fact",
    "sales_stg",
    "salesid",
    "sales_key",
    (
        "sales_key",
        "list_key",
        "seller_key",
        "buyer_key",
        "event_key",
        "date_key",
        "salesid",
        "qtysold",
        "pricepaid",
        "commission",
        "saletime",
    ),
    (
        Lookup("list_key", "listid", "listings_stg"),
        Lookup("seller_key", "sellerid", "users_stg"),
        Lookup("buyer_key", "buyerid", "users_stg"),
        Lookup("event_key", "eventid", "events_stg"),
        Lookup("date_key", "dateid", "date_stg"),
    ),
)

DIMENSIONS = (VENUE_DIM, CATEGORY_DIM, USERS_DIM, DATE_DIM)
# Facts in dependency order: listings need events, sales need listings.
FACTS = (EVENTS_FACT, LISTINGS_FACT, SALES_FACT)
STAR_TABLES = DIMENSIONS + FACTS
STAR_BY_NAME = {t.name: t for t in STAR_TABLES}
