"""The letter-grade scale as native Spark column expressions.

Every conversion here is a built-in expression, so it stays inside
whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve accepted letters in score order: position 0 is F, position 11 is A.
LETTERS = ["F", "D-", "D", "D+", "C-", "C", "C+", "B-", "B", "B+", "A-", "A"]

MIN_SCORE = 0
MAX_SCORE = len(LETTERS) - 1

# Withdrawal code, counted separately from the letters in the summaries.
WITHDRAWAL = "W"
# Failing letter.
FAIL = "F"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale() -> Column:
    """The scale as a literal array column, for position lookups."""
    return F.array(*[F.lit(x) for x in LETTERS])


def is_valid_letter(grade: Column | str) -> Column:
    """True when the grade equals one of the twelve letters exactly.

    No trimming, case folding or Unicode normalisation; null is not valid.
    Written as IN so the predicate is pushed down to Parquet scans.
    """
    g = _col(grade)
    return g.isNotNull() & g.isin(LETTERS)


def encode(grade: Column | str) -> Column:
    """Letter to score (F=0 .. A=11); anything else, null included, gives null."""
    pos = F.array_position(scale(), _col(grade))
    return F.when(pos > 0, (pos - 1).cast("int"))


def decode(score: Column | str) -> Column:
    """Score to letter; null or a score outside 0..11 gives null."""
    return F.get(scale(), _col(score).cast("int"))


def round_half_even(x: Column | str) -> Column:
    """Nearest integer with exact halves going to the even neighbour.

    NaN and null give null, so the integer cast can never fail under ANSI mode.
    """
    v = _col(x)
    return F.when(v.isNotNull() & ~F.isnan(v), F.bround(v, 0).cast("int"))


def clamp(x: Column | str, lo: float = MIN_SCORE, hi: float = MAX_SCORE) -> Column:
    """Clamp to [lo, hi]; NaN and null stay null instead of becoming a bound."""
    v = _col(x).cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v), F.least(F.greatest(v, F.lit(float(lo))), F.lit(float(hi))))


def score_of_prediction(x: Column | str) -> Column:
    """Model output to an integer score: clamp to the scale, then round half to even."""
    return round_half_even(clamp(x))


def letter_of_prediction(x: Column | str) -> Column:
    """Model output to a letter: clamp, round half to even, decode."""
    return decode(score_of_prediction(x))


def positive_gpa(gpa: Column | str) -> Column:
    """GPA above zero. NaN compares greater than every number in Spark, so it is excluded explicitly."""
    g = _col(gpa)
    return g.isNotNull() & ~F.isnan(g) & (g > 0)


def usable_gpa(gpa: Column | str) -> Column:
    """GPA that a request may carry: present, a number, and not zero. Negative values pass."""
    g = _col(gpa)
    return g.isNotNull() & ~F.isnan(g) & (g != 0)
