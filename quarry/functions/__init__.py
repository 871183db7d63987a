"""Column expressions used across the jobs. All are built-in Spark SQL expressions, so they
stay inside whole-stage code generation."""

from quarry.functions.parse import parse_number, NUMBER_PATTERN
from quarry.functions.calendar import weekday, is_weekend, is_friday_or_saturday
from quarry.functions.labels import relevance, three_class
