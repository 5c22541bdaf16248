"""tagtrack: tag-detection telemetry analytics on Spark.

Turns antenna reads of tagged fish into presences and attempts, measures and
classifies them against a trial calendar, and builds censored time-to-event
tables, furthest-ascent summaries and video cut lists. Every step is a
DataFrame transformation, so the same code runs on a laptop or a cluster.
"""

from tagtrack.rules import ATTEMPT_RATE, DMAX, VIDEO, StudyRules

__all__ = ["StudyRules", "ATTEMPT_RATE", "DMAX", "VIDEO"]
