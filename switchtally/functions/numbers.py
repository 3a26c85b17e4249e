"""Exact integer arithmetic on counters and ranks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchtally.feeds import get_feeds
from switchtally.functions.columns import as_column


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Unlike ``/``, this stays exact above 2**53."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide positive integers, rounding up."""
    return int_div(dividend + divisor - 1, divisor)


def counter_to_bytes(counter: str) -> Column:
    """Convert a report's counter to bytes, since some switches (``id_psx``) report in bits."""
    bit_switch_ids = [feed.id_psx for feed in get_feeds() if feed.units == "bits"]
    return F.when(F.col("id_psx").isin(bit_switch_ids), int_div(counter, 8)).otherwise(
        F.col(counter)
    )


def total_bytes() -> Column:
    """Return the sum of a row's upload and download bytes."""
    return F.col("up_tx") + F.col("down_tx")


def clamped_log1p(value: Column | str) -> Column:
    """Return ln(1 + value), clamping negative inputs to 0."""
    return F.log1p(F.greatest(as_column(value), F.lit(0)))


def power_of_two_floor(value: Column | str) -> Column:
    """Return the largest power of two less than or equal to ``value``, or 0 if there is none."""
    value = as_column(value)
    highest_bit = F.length(F.bin(value)) - 1
    power = F.call_function("shiftleft", F.lit(1).cast("bigint"), highest_bit)
    return F.when(value > 0, power).otherwise(0)


def lower_median(values: Column | str) -> Column:
    """Return the median of a small array, taking the lower of two middle elements; null if it is empty."""
    return F.get(F.sort_array(values), int_div(F.size(values) - 1, 2).cast("int"))
