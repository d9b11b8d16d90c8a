"""Column-expression helpers: rounding, keys, dates, labels and CO2 factors."""

from voltaic.functions.co2 import co2_avoided
from voltaic.functions.dates import month_start, year_month_parts
from voltaic.functions.formatting import percent_label, thousands_label
from voltaic.functions.keys import surrogate_id
from voltaic.functions.rounding import dec3, from_nano, nano_round3, round3, round_dec, round_half_away, to_nano

__all__ = ["co2_avoided", "dec3", "from_nano", "month_start", "nano_round3", "percent_label", "round3",
           "round_dec", "round_half_away", "surrogate_id", "thousands_label", "to_nano", "year_month_parts"]
