"""The policy-period calendar.

Sales are compared across periods defined by two migration policies: a first route
("LOTR") and a second visa route ("BNO"). Their active intervals overlap, so a sale
carries four boolean flags, which then resolve to exactly one of five labels:

====================  ===========================  ========================
label                 flags                        dates (inclusive)
====================  ===========================  ========================
``P0_baseline``       is_baseline                  2017-01-01 .. 2020-06-30
``P1_lotr_only``      is_lotr_active               2020-07-01 .. 2021-01-30
``P1P2_overlap``      is_lotr_active, is_bno_active  2021-01-31 .. 2021-07-19
``P2_bno_only``       is_bno_active                2021-07-20 .. 2022-12-31
``P3_post_wave``      is_post_wave                 2023-01-01 ..
====================  ===========================  ========================

Sales before the analysis start are removed during cleaning, so the fallback label
``other`` only appears for a custom calendar with gaps.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BASELINE = "P0_baseline"
LOTR_ONLY = "P1_lotr_only"
OVERLAP = "P1P2_overlap"
BNO_ONLY = "P2_bno_only"
POST_WAVE = "P3_post_wave"
OTHER = "other"

PERIOD_LABELS = [BASELINE, LOTR_ONLY, OVERLAP, BNO_ONLY, POST_WAVE]

# Chart labels of the periods, as the comparison chart shows them.
PERIOD_DISPLAY_LABELS = {
    "P0_baseline": "P0 Baseline (2017-2020)",
    "P1_lotr_only": "P1 LOTR Only (Jul-Jan 2021)",
    "P1P2_overlap": "P1+P2 Overlap (Jan-Jul 2021)",
    "P2_bno_only": "P2 BNO Only (Jul 2021-Dec 2022)",
    "P3_post_wave": "P3 Post-wave (2023+)",
}


@dataclass(frozen=True)
class PolicyCalendar:
    """Inclusive date bounds of the analysis window and the policy flags."""

    analysis_start: dt.date = dt.date(2017, 1, 1)
    baseline_end: dt.date = dt.date(2020, 6, 30)
    lotr_start: dt.date = dt.date(2020, 7, 1)
    lotr_end: dt.date = dt.date(2021, 7, 19)
    bno_start: dt.date = dt.date(2021, 1, 31)
    bno_end: dt.date = dt.date(2022, 12, 31)
    post_wave_start: dt.date = dt.date(2023, 1, 1)

    def flags(self, date_col: str | Column = "transfer_date") -> dict[str, Column]:
        """The four period flags of a date column, as named Column expressions."""
        d = F.col(date_col) if isinstance(date_col, str) else date_col
        return {
            "is_baseline": d.between(F.lit(self.analysis_start), F.lit(self.baseline_end)),
            "is_lotr_active": d.between(F.lit(self.lotr_start), F.lit(self.lotr_end)),
            "is_bno_active": d.between(F.lit(self.bno_start), F.lit(self.bno_end)),
            "is_post_wave": d >= F.lit(self.post_wave_start),
        }

    @staticmethod
    def label_from_flags(
        baseline: Column, lotr: Column, bno: Column, post_wave: Column
    ) -> Column:
        """Resolve the four flags to one label; the first matching rule wins."""
        return (
            F.when(baseline, F.lit(BASELINE))
            .when(lotr & ~bno, F.lit(LOTR_ONLY))
            .when(lotr & bno, F.lit(OVERLAP))
            .when(~lotr & bno, F.lit(BNO_ONLY))
            .when(post_wave, F.lit(POST_WAVE))
            .otherwise(F.lit(OTHER))
        )

    def label(self, date_col: str | Column = "transfer_date") -> Column:
        """Period label of a date column, computed from its flags."""
        f = self.flags(date_col)
        return self.label_from_flags(
            f["is_baseline"], f["is_lotr_active"], f["is_bno_active"], f["is_post_wave"]
        )

    def period_years(self, *labels: str) -> tuple[int, int | None]:
        """First and last calendar year that can hold sales of the given labels.

        Used to add a ``year`` predicate when reading year-partitioned silver, so
        the scan prunes partitions outside the periods a query needs. ``None`` as
        the upper bound means open-ended.
        """
        spans = {
            BASELINE: (self.analysis_start, self.baseline_end),
            LOTR_ONLY: (self.lotr_start, self.bno_start - dt.timedelta(days=1)),
            OVERLAP: (self.bno_start, self.lotr_end),
            BNO_ONLY: (self.lotr_end + dt.timedelta(days=1), self.bno_end),
            POST_WAVE: (self.post_wave_start, None),
        }
        chosen = [spans[label] for label in labels]
        lo = min(s for s, _ in chosen).year
        ends = [e for _, e in chosen]
        hi = None if any(e is None for e in ends) else max(ends).year
        return lo, hi


DEFAULT_CALENDAR = PolicyCalendar()
