"""Study rules: thresholds, flow labels, category sets and trimming switches.

The three products of the pipeline differ only in these rules, so each is a
frozen instance that callers can copy with ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StudyRules:
    # A silence longer than this (seconds) ends a presence; exactly gap_s continues it.
    gap_s: float = 40.0
    # Flow labels of the calendar: the two run flows and the three buffers.
    run_flows: tuple[str, ...] = ("100", "150")
    start_buffer: str = "SDB"
    mid_buffer: str = "MDB"
    end_buffer: str = "EDB"
    # Resting fish: a long silence is bridged when the antenna step is within
    # +-resting_step, the antenna is not the entrance, and the configuration matches.
    resting_configuration: int | None = 500
    resting_step: int = 2
    entrance_antenna: int = 1
    # Presence categories whose reads are measured as attempts.
    keep_categories: tuple[int, ...] = (0, 2, 3, 4, 5, 6, 7)
    # Furthest-ascent trimming: drop the second-trial part of category 6
    # presences, and drop mid- and end-of-day buffer reads.
    trim_cross_trial: bool = False
    trim_buffers: bool = False
    # Species kept in the products (None keeps every species, nulls included).
    species: tuple[str, ...] | None = ("R", "K")
    # Reads outside every trial inherit the trial of the tag's previous read.
    fill_unmatched: bool = True
    # Width of the time buckets that split a tag's reads across tasks.
    bucket_s: int = 3600
    # Categories whose risk clock starts at t_start_attempt_rate.
    early_origin_categories: tuple[int, ...] = (3, 6, 7)

    @property
    def buffers(self) -> tuple[str, str, str]:
        return (self.start_buffer, self.mid_buffer, self.end_buffer)


# Censored time-to-attempt table.
ATTEMPT_RATE = StudyRules()
# Furthest ascent per fish and trial (use with the two-hour calendar).
DMAX = StudyRules(keep_categories=(0, 2, 3, 5, 6, 7), trim_cross_trial=True, trim_buffers=True)
# Video cut list: only attempts that stay inside one trial.
VIDEO = StudyRules(keep_categories=(0,), species=None)
