"""Explicit schemas for all datasets that the library reads."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    return StructType([*schema, *make_struct(**fields)])


def _response_schema(**request_fields: DataType) -> StructType:
    return make_struct(
        response_id=LONG,
        **request_fields,
        fetched_at=TIMESTAMP_NTZ,
        status=INT,
        body=TEXT
    )


# Raw API responses from the data provider, one row per request.
STATION_PAGES = _response_schema(page=INT)
STATION_DETAILS = _response_schema(location_id=LONG)
DAY_PAGES = _response_schema(sensor_id=LONG, page=INT)

# Element schemas of the `results` array in each type of response body.
STATION_RESULT = make_struct(
    id=LONG,
    name=TEXT,
    locality=TEXT,
    timezone=TEXT,
    coordinates=make_struct(latitude=DOUBLE, longitude=DOUBLE),
)
DETAIL_RESULT = make_struct(
    id=LONG,
    name=TEXT,
    locality=TEXT,
    country=make_struct(code=TEXT),
    sensors=ArrayType(
        make_struct(id=LONG, parameter=make_struct(name=TEXT, units=TEXT))
    ),
)
DAY_RESULT = make_struct(
    value=DOUBLE,
    period=make_struct(datetimeFrom=make_struct(utc=TEXT)),
    summary=make_struct(avg=DOUBLE, max=DOUBLE, min=DOUBLE, sd=DOUBLE),
)
# Subset of `DAY_RESULT` for jobs that only count or average; the parser skips the other fields.
DAY_VALUE = make_struct(value=DOUBLE)

# Pipeline stages, from the catalogs to the fact table.
STATIONS = make_struct(
    id=LONG, name=TEXT, city=TEXT, timezone=TEXT, latitude=DOUBLE, longitude=DOUBLE
)
SENSORS = make_struct(
    sensor_id=LONG,
    parameter=TEXT,
    units=TEXT,
    location_id=LONG,
    location_name=TEXT,
    city=TEXT,
    country=TEXT,
)
DAILY_ROWS = make_struct(
    sensor_id=LONG,
    location_id=LONG,
    city=TEXT,
    country=TEXT,
    date_utc=TEXT,
    value=DOUBLE,
    avg=DOUBLE,
    max=DOUBLE,
    min=DOUBLE,
    std_dev=DOUBLE,
)
CLEAN_ROWS = make_struct(
    sensor_id=LONG,
    location_id=LONG,
    location_name=TEXT,
    timestamp=TIMESTAMP_NTZ,
    value=DOUBLE,
)
READINGS = make_struct(
    id=LONG,
    sensor_id=LONG,
    location_id=LONG,
    location_name=TEXT,
    value=DOUBLE,
    timestamp=TIMESTAMP_NTZ,
)
# In the fact table, readings from the live feed also record their source delivery.
TRACED_READINGS = extend_schema(READINGS, delivery_id=LONG)

STAGE_FILES = make_struct(file_id=LONG, stage=TEXT, content=TEXT)
LIVE_FEED = make_struct(
    delivery_id=LONG,
    received_at=TIMESTAMP_NTZ,
    sensor_id=LONG,
    location_id=LONG,
    date_utc=TEXT,
    value=DOUBLE,
)

# Tables in a data directory, each stored as `<name>.parquet`.
TABLES = {
    "station_pages": STATION_PAGES,
    "station_details": STATION_DETAILS,
    "day_pages": DAY_PAGES,
    "stage_files": STAGE_FILES,
    "stations": STATIONS,
    "sensors": SENSORS,
    "daily_rows": DAILY_ROWS,
    "clean_rows": CLEAN_ROWS,
    "readings": READINGS,
    "live_feed": LIVE_FEED,
}
