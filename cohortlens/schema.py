"""The trial data model: the measurement panel, delivery fields and table schemas."""

# Immune cell populations, in report display order.
PANEL = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# Values that the store accepts.
SEXES = ("M", "F", "O")
RESPONSES = ("no", "yes")
SAMPLE_TYPES = ("PBMC", "WB")
MIN_AGE, MAX_AGE = 1, 149

# Sample collection days scheduled by the protocol, counted from the start of treatment.
PLANNED_VISITS = (0, 7, 14)
MIDPOINT_DAY = 7

TIME = "time_from_treatment_start"

# A delivery is denormalized: one row per sample, with the subject's fields repeated on each row.
SUBJECT_FIELDS = ("project", "condition", "treatment", "age", "sex", "response")
INTEGER_FIELDS = ("age", TIME, *PANEL)
DELIVERY_FIELDS = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    TIME,
    *PANEL,
)

_COUNT_COLUMNS = ", ".join(f"{population} bigint" for population in PANEL)
_TEXT_COLUMNS = ", ".join(f"{field} string" for field in DELIVERY_FIELDS)

# The first column of every stored table is its primary key.
TRIAL_SCHEMAS = {
    "projects": "project_id string",
    "conditions": "condition_id bigint, condition_name string",
    "treatments": "treatment_id bigint, treatment_name string",
    "subjects": (
        "subject_id string, project_id string, condition_id bigint, treatment_id bigint, "
        "age bigint, sex string, response string"
    ),
    "samples": f"sample_id string, subject_id string, sample_type string, {TIME} bigint",
    "cell_counts": f"sample_id string, {_COUNT_COLUMNS}",
}
TRIAL_COLUMNS = {
    table: [column.split()[0] for column in schema.split(",")]
    for table, schema in TRIAL_SCHEMAS.items()
}

# The three large tables are bucketed by primary key.
BUCKET_KEYS = {
    table: TRIAL_COLUMNS[table][0] for table in ("subjects", "samples", "cell_counts")
}

DELIVERY_SCHEMA = f"row_idx bigint, exported_at timestamp, {_TEXT_COLUMNS}"
CSV_LINES_SCHEMA = "file_name string, line_no bigint, line string"
PANEL_FEED_SCHEMA = (
    "row_idx bigint, sample_id string, cell_type string, cell_count bigint"
)
