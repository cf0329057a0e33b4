"""Explicit schemas for all input and intermediate tables.

Schemas are never inferred between stages: inference would turn route ``007`` into the number 7.
All timestamps are local wall-clock times without a time zone.
"""

from pyspark.sql.types import (
    ArrayType,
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

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
VALUES = ArrayType(DOUBLE)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names and every column typed as a string."""
    return build_schema(**dict.fromkeys(schema.names, TEXT))


# The 25 fields of a raw CSV record, in file order.
RAW_STOP_RECORDS = build_schema(
    calendar_date=DATE,
    route=TEXT,
    route_variant=TEXT,
    direction=TEXT,
    timetable_hour_band=TEXT,
    trip_code=TEXT,
    vehicletrip=TEXT,
    trip_point=TEXT,
    transit_stop=LONG,
    transit_stop_sequence=INT,
    transit_stop_description=TEXT,
    timetable_time=TEXT,
    actual_time=TEXT,
    suburb=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    depot=TEXT,
    bus_configuration=TEXT,
    bus_doors=INT,
    seated_capacity=INT,
    standing_capacity=INT,
    total_capacity=INT,
    opal_record_status=TEXT,
    time_period=TEXT,
    capacity_bucket=TEXT,
)

STOP_RECORDS = StructType([*RAW_STOP_RECORDS, StructField("dataset", TEXT)])

# The 24 columns produced by preparation and consumed by exploration, regression and series building.
FEATURES = build_schema(
    calendar_date=DATE,
    timetable_time=TIME,
    route=TEXT,
    route_variant=TEXT,
    direction=TEXT,
    transit_stop=LONG,
    transit_stop_sequence=INT,
    suburb=TEXT,
    depot=TEXT,
    bus_configuration=TEXT,
    seated_capacity=INT,
    standing_capacity=INT,
    total_capacity=INT,
    capacity_bucket=TEXT,
    dataset=TEXT,
    is_weekend=INT,
    timetable_hr_sin=DOUBLE,
    timetable_hr_cos=DOUBLE,
    timetable_min_sin=DOUBLE,
    timetable_min_cos=DOUBLE,
    day_of_week_sin=DOUBLE,
    day_of_week_cos=DOUBLE,
    lateness_minutes=DOUBLE,
    lateness_bucket=TEXT,
)

LABELLED_STOPS = build_schema(
    row_id=LONG,
    calendar_date=DATE,
    timetable_time=TIME,
    route=TEXT,
    route_variant=TEXT,
    direction=TEXT,
    transit_stop=LONG,
    transit_stop_sequence=INT,
    suburb=TEXT,
    depot=TEXT,
    bus_configuration=TEXT,
    seated_capacity=INT,
    standing_capacity=INT,
    total_capacity=INT,
    capacity_bucket=TEXT,
    dataset=TEXT,
    lateness_minutes=DOUBLE,
)

SERIES = build_schema(item_id=TEXT, start=TEXT, target=VALUES, freq=TEXT)
SERIES_CSV = build_schema(item_id=TEXT, start=TEXT, target=TEXT, freq=TEXT)

TABLE_SCHEMAS = {
    "stop_records": STOP_RECORDS,
    "stop_csv_lines": build_schema(
        line_id=LONG, file_name=TEXT, dataset=TEXT, line_no=INT, line_text=TEXT
    ),
    "labelled_stops": LABELLED_STOPS,
    "packed_series": StructType([StructField("row_id", LONG), *SERIES]),
    "series_text": StructType([StructField("row_id", LONG), *SERIES_CSV]),
    "forecast_paths": build_schema(
        item_id=TEXT, model=TEXT, path_no=INT, path_values=VALUES
    ),
    "occupancy_levels": build_schema(capacity_bucket=TEXT, load_share=DOUBLE),
    "collection_weeks": build_schema(dataset=TEXT, first_date=DATE, last_date=DATE),
}
