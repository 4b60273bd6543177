"""Column expressions shared by the operators: text, identifiers, dates and money."""

from tillroll.functions.dates import calendar_columns, invoice_timestamp, sale_date, sale_date_text
from tillroll.functions.identifiers import parse_identifier
from tillroll.functions.money import cents, round_double, rounded_ratio, tax_on
from tillroll.functions.text import clean_text, strip_space, title_case

__all__ = [
    "calendar_columns",
    "cents",
    "clean_text",
    "invoice_timestamp",
    "parse_identifier",
    "round_double",
    "rounded_ratio",
    "sale_date",
    "sale_date_text",
    "strip_space",
    "tax_on",
    "title_case",
]
