"""Column expressions used across the library."""

from entitywatch.functions.dates import clean_date, is_iso_datetime, repair_date_order
from entitywatch.functions.labels import (
    entity_type_label,
    metric_label,
    metric_row_key,
    property_label,
    tag_label,
    title_case,
)
from entitywatch.functions.lists import code_origin, format_list_text, parse_list_text

__all__ = [
    "clean_date",
    "code_origin",
    "entity_type_label",
    "format_list_text",
    "is_iso_datetime",
    "metric_label",
    "metric_row_key",
    "parse_list_text",
    "property_label",
    "repair_date_order",
    "tag_label",
    "title_case",
]
