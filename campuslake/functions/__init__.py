"""Column expressions. Every function takes and returns ``Column`` and stays inside whole-stage codegen."""

from campuslake.functions.text import (
    correct_values, digit_suffix, digits_only, first_token, full_name, last_chars_clean, matches, or_default,
)
from campuslake.functions.times import (
    age_days, before_after, date_token_to_date, from_epoch, from_epoch_ntz, ntz, parse_any, shift_hms, to_zone,
)

__all__ = [
    "age_days", "before_after", "correct_values", "date_token_to_date", "digit_suffix", "digits_only",
    "first_token", "from_epoch", "from_epoch_ntz", "full_name", "last_chars_clean", "matches", "ntz", "or_default",
    "parse_any", "shift_hms", "to_zone",
]
