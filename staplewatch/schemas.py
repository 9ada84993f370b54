"""Source table schemas and key columns."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_WHOLE = LongType()
_NUMBER = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_QUOTE_FIELDS = dict(
    date=_DATE,
    admin1=_TEXT,
    admin2=_TEXT,
    market=_TEXT,
    market_id=_WHOLE,
    latitude=_NUMBER,
    longitude=_NUMBER,
    category=_TEXT,
    commodity=_TEXT,
    commodity_id=_WHOLE,
    unit=_TEXT,
    priceflag=_TEXT,
    pricetype=_TEXT,
    currency=_TEXT,
    price=_NUMBER,
    usdprice=_NUMBER,
)
_DAILY_WEATHER_FIELDS = dict(
    time=_DATE, precipitation_sum=_NUMBER, temperature_2m_max=_NUMBER
)

QUOTE_SCHEMA = _schema(**_QUOTE_FIELDS)

SOURCE_SCHEMAS = {
    "prices": QUOTE_SCHEMA,
    "price_updates": _schema(update_id=_WHOLE, received_at=_TIME, **_QUOTE_FIELDS),
    "weather_daily": _schema(**_DAILY_WEATHER_FIELDS),
    "region_weather": _schema(admin1=_TEXT, **_DAILY_WEATHER_FIELDS),
    "cpi": _schema(year=_WHOLE, fp_cpi_totl=_NUMBER),
    "price_files": _schema(
        file_id=_WHOLE, country=_TEXT, file_name=_TEXT, landed_at=_TIME, content=_TEXT
    ),
    "weather_payloads": _schema(
        payload_id=_WHOLE, country=_TEXT, site=_TEXT, fetched_at=_TIME, body=_TEXT
    ),
    "cpi_payloads": _schema(
        payload_id=_WHOLE, country=_TEXT, fetched_at=_TIME, body=_TEXT
    ),
}

QUOTE_COLUMNS = tuple(_QUOTE_FIELDS)

# Wholesale and retail quotes on the same day are distinct records, so the key includes pricetype.
QUOTE_KEY = ("admin1", "market", "commodity", "date", "pricetype")
SERIES_KEY = ("region", "commodity")
SERIES_MONTH_KEY = (*SERIES_KEY, "month")

# Row versions are ordered by these columns; the highest version takes precedence.
UPDATE_VERSION = ("received_at", "update_id")
PAYLOAD_VERSION = ("fetched_at", "payload_id")
