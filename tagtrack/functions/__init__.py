"""Column expressions shared by the operators."""

from tagtrack.functions.timecols import days_between, micros_between, minutes_between, seconds_between

__all__ = ["micros_between", "seconds_between", "minutes_between", "days_between"]
