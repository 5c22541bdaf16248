"""Presence categories from the flows of a presence's first and last reads.

Categories (first match wins; "run" is either run flow):
  1 start-of-day buffer to start-of-day buffer
  2 start-of-day buffer to anything else
  3 run to mid-day buffer
  4 mid-day buffer to mid-day buffer
  5 mid-day buffer to run
  6 run to the other run flow
  7 run to end-of-day buffer
  8 end-of-day buffer to end-of-day buffer
  0 any other identical pair
  null otherwise (for example mid-day to end-of-day buffer, or no flow)
Flows are compared, not trial ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtrack.rules import StudyRules


def category(first: Column, last: Column, rules: StudyRules) -> Column:
    sdb, mdb, edb = (F.lit(b) for b in rules.buffers)
    runs = list(rules.run_flows)
    run_first = first.isin(runs)
    run_last = last.isin(runs)
    return (
        F.when((first == sdb) & (last == sdb), 1)
        .when((first == sdb) & (last != sdb), 2)
        .when(run_first & (last == mdb), 3)
        .when((first == mdb) & (last == mdb), 4)
        .when((first == mdb) & run_last, 5)
        .when(run_first & run_last & (first != last), 6)
        .when(run_first & (last == edb), 7)
        .when((first == edb) & (last == edb), 8)
        .when(first == last, 0)
        .cast("int")
    )


def cull(first: Column, last: Column) -> Column:
    """The last flow when it differs from the first, else null."""
    return F.when(first != last, last)
