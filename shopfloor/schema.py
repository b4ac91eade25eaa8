"""Column names, types and fixed vocabularies of the job data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen job columns, in schema order, with their Spark types.
JOB_FIELDS: list[tuple[str, T.DataType]] = [
    ("job_id", T.StringType()),
    ("machine_id", T.StringType()),
    ("department", T.StringType()),
    ("shift", T.StringType()),
    ("scheduled_start", T.TimestampNTZType()),
    ("scheduled_end", T.TimestampNTZType()),
    ("actual_start", T.TimestampNTZType()),
    ("actual_end", T.TimestampNTZType()),
    ("scheduled_qty", T.LongType()),
    ("actual_qty", T.LongType()),
    ("machine_capacity", T.LongType()),
    ("workers_assigned", T.LongType()),
    ("max_workers", T.LongType()),
    ("efficiency_score", T.DoubleType()),
    ("delay_hours", T.DoubleType()),
    ("delay_reason", T.StringType()),
]
JOB_COLUMNS: list[str] = [name for name, _ in JOB_FIELDS]
JOB_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in JOB_FIELDS])

# Export bookkeeping carried by every row of the job-records table.
RECORD_COLUMNS: list[str] = JOB_COLUMNS + ["source_file", "exported_at"]
RECORD_SCHEMA = T.StructType(
    JOB_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("exported_at", T.TimestampNTZType(), True),
    ]
)

# The fifteen attributes a job event may set (everything but the key).
JOB_ATTRIBUTES: list[str] = JOB_COLUMNS[1:]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("job_id", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
    + JOB_SCHEMA.fields[1:]
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Header names used by the shop-floor CSV export, in schema order; each maps to
# the job column of the same position in JOB_COLUMNS.
CSV_HEADER_NAMES: list[str] = [
    "Job_ID", "Machine_ID", "Department", "Shift",
    "Scheduled_Start", "Scheduled_End", "Actual_Start", "Actual_End",
    "Scheduled_Qty", "Actual_Qty", "Machine_Capacity",
    "Workers_Assigned", "Max_Workers",
    "Efficiency_Score", "Delay_Hours", "Delay_Reason",
]
CSV_HEADER_TO_COLUMN: dict[str, str] = dict(zip(CSV_HEADER_NAMES, JOB_COLUMNS))

# Field texts read as missing values in CSV exports.
MISSING_TOKENS: list[str] = ["", "NA", "N/A", "NULL", "NaN", "None", "null"]

# The five departments of the plant, exactly as the schema spells them.
DEPARTMENTS: list[str] = ["Assembly", "Machining", "Fabrication", "Quality", "Packaging"]

# The three shifts.
SHIFTS: list[str] = ["Morning", "Afternoon", "Night"]

# Reason text meaning "no delay"; anything else, null included, is attributed.
NO_DELAY = "No Delay"

# The five named delay causes.
DELAY_CAUSES: list[str] = [
    "Material Shortage", "Machine Breakdown", "Labour Absence", "Power Outage", "Quality Rework",
]

# Efficiency bands: (order, label, lower bound exclusive, upper bound inclusive).
# The labels use an en dash (U+2013).
EFFICIENCY_BANDS: list[tuple[int, str, float, float]] = [
    (1, "Critical (<50)", 0.0, 50.0),
    (2, "Low (50–65)", 50.0, 65.0),
    (3, "Moderate (65–80)", 65.0, 80.0),
    (4, "High (>80)", 80.0, 100.0),
]
