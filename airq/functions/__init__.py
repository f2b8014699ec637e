"""Column expressions: parsing, time keys, rounding, status bits and names."""
from airq.functions.parsing import (bool_text, nan_to_null, parse_bool_text,
                                    parse_int, parse_legacy_timestamp,
                                    parse_live_timestamp, parse_number,
                                    parse_serial)
from airq.functions.stats import (exact_sum, gaps_of_sorted, mean_of,
                                  modal_count, modal_value, round_half_even)
from airq.functions.timefns import (date_parts, day_of, epoch_seconds,
                                    format_export_timestamp, hour_start,
                                    seconds_between, shift_time)

__all__ = [
    "bool_text", "date_parts", "day_of", "epoch_seconds",
    "exact_sum", "format_export_timestamp", "gaps_of_sorted",
    "hour_start", "mean_of", "modal_count", "modal_value", "nan_to_null",
    "parse_bool_text", "parse_int", "parse_legacy_timestamp",
    "parse_live_timestamp", "parse_number", "parse_serial",
    "round_half_even", "seconds_between", "shift_time",
]
