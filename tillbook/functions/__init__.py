"""Column expressions and small DataFrame idioms shared by the operators."""

from tillbook.functions.columns import (
    java_trim, is_blank_text, parse_int_text, utc_date, week_start, month_start,
    hour_bucket, uuid_from, money_text, synthetic_payment_method, day_range,
)
from tillbook.functions.frames import (
    once, tickets_once, lines_once, events_once, edits_once, top1,
)
