"""Column expressions shared by the jobs. All are native Spark expressions."""

from opinio.functions.columns import (
    batch_number,
    epoch_seconds,
    is_json_object,
    parse_event_body,
    rating_efficiency,
    review_month,
    round_half_up,
    time_from_filename,
)
