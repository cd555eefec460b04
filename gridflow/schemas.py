"""Input schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
ID = LongType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same field names, all typed as strings."""
    return record(**dict.fromkeys(schema.names, STRING))


# A row of a readings CSV. A message has the same fields, in the order of MESSAGE_KEYS.
READING = record(
    facility_name=STRING,
    facility_code=STRING,
    unit_code=STRING,
    power_mw=DOUBLE,
    emissions_t=DOUBLE,
    timestamp=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
)

# A message as stored by the subscriber.
LOG = record(
    received_at=TIMESTAMP,
    event_time=TIMESTAMP,
    facility_name=STRING,
    facility_code=STRING,
    unit_code=STRING,
    power_mw=DOUBLE,
    emissions_t=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    geometry=record(x=DOUBLE, y=DOUBLE),
)

CATALOGUE_RESPONSE = record(
    response_id=ID,
    network_id=STRING,
    status_id=STRING,
    fetched_at=TIMESTAMP,
    body=STRING,
)
METRIC_RESPONSE = record(
    response_id=ID,
    facility_code=STRING,
    metric=STRING,
    fetched_at=TIMESTAMP,
    status_code=IntegerType(),
    body=STRING,
)
PERIOD_RESPONSE = StructType(
    [
        *METRIC_RESPONSE.fields,
        *record(period_start=TIMESTAMP, period_end=TIMESTAMP).fields,
    ]
)
READING_FILE = record(file_id=ID, landed_at=TIMESTAMP, content=STRING)
DELIVERY = record(delivery_id=ID, delivered_at=TIMESTAMP, payload=BinaryType())

# JSON response bodies. A data point is a mixed-type [time, value] array, so both elements are read as strings.
CATALOGUE_BODY = record(
    data=ArrayType(
        record(code=STRING, name=STRING, location=record(lat=DOUBLE, lng=DOUBLE))
    )
)
SERIES = record(columns=record(unit_code=STRING), data=ArrayType(ArrayType(STRING)))
METRIC_BODY = record(data=ArrayType(record(results=ArrayType(SERIES))))

UNIT_KEY = ("facility_code", "unit_code")
READING_KEY = (*UNIT_KEY, "event_time")
MEASURES = ("power_mw", "emissions_t")
READING_NUMERIC_COLUMNS = (*MEASURES, "lat", "lon")
MESSAGE_KEYS = (
    "facility_name",
    "facility_code",
    "unit_code",
    "timestamp",
    "power_mw",
    "emissions_t",
    "lat",
    "lon",
)
FACILITY_COLUMNS = ("facility_code", "facility_name", "latitude", "longitude")
STATUS_COLUMNS = ("facility_name", *READING_KEY, *MEASURES, "latitude", "longitude")
STATUS = StructType([LOG[name] for name in STATUS_COLUMNS])
