"""Column expressions used by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes are ASCII-only for \s and case folding unless (?U) is given.
_EDGE_BLANKS = r"(?U)^\s+|\s+\z"


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode blanks and tabs included."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def primary_value(c: Column | str, sep: str = ";") -> Column:
    """First element of a delimited list (the primary artist), with edge blanks removed."""
    return strip_blanks(F.substring_index(_col(c), sep, 1))


def contains_ci(text: Column | str, query: Column | str) -> Column:
    """Literal containment ignoring case; a null text never matches."""
    return F.coalesce(F.lower(_col(text)).contains(_col(query)), F.lit(False))


def normalise_query(q: Column | str) -> Column:
    """Lower-case a free-text query and remove its edge blanks."""
    return strip_blanks(F.lower(_col(q)))


def dot(a: Column | str, b: Column | str, dim: int) -> Column:
    """Dot product of two fixed-length arrays, unrolled so it compiles to plain arithmetic."""
    a, b = _col(a), _col(b)
    return reduce(lambda x, y: x + y, [a[i] * b[i] for i in range(dim)])


def norm(a: Column | str, dim: int) -> Column:
    return F.sqrt(dot(a, a, dim))


def cosine(a: Column | str, b: Column | str, dim: int) -> Column:
    """Cosine similarity; 0 when either vector is all zeros."""
    denom = norm(a, dim) * norm(b, dim)
    return F.when(denom == 0, F.lit(0.0)).otherwise(dot(a, b, dim) / denom)


def euclidean(a: Column | str, b: Column | str, dim: int) -> Column:
    a, b = _col(a), _col(b)
    return F.sqrt(reduce(lambda x, y: x + y, [(a[i] - b[i]) * (a[i] - b[i]) for i in range(dim)]))


def significance_label(p: Column | str) -> Column:
    """Stars for a p-value: *** below 0.001, ** below 0.01, * below 0.05, else ns."""
    p = _col(p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < 0.001, "***")
        .when(p < 0.01, "**")
        .when(p < 0.05, "*")
        .otherwise("ns")
    )


def month_date(year: Column | str, month: Column | str) -> Column:
    """First day of the month, null when the month is outside 1-12."""
    y, m = _col(year), _col(month)
    return F.when(m.between(1, 12), F.make_date(y, m, F.lit(1)))


def fractional_year(year: Column | str, month: Column | str) -> Column:
    return _col(year) + (_col(month) - 1) / 12.0


def seeded_hash(seed: Column | str | int, key: Column | str) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned number.

    The same value is easy to compute in any engine, so samples, splits and
    folds are reproducible outside Spark.
    """
    seed_col = F.lit(str(seed)) if isinstance(seed, int) else _col(seed).cast("string")
    digest = F.md5(F.concat(seed_col, F.lit(":"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def percent_label(c: Column | str) -> Column:
    """Similarity as a percentage with one decimal, for example '87.3%'."""
    return F.concat(F.format_string("%.1f", _col(c) * 100.0), F.lit("%"))


def clip(c: Column | str, lo: float, hi: float) -> Column:
    return F.least(F.greatest(_col(c), F.lit(lo)), F.lit(hi))


def sigmoid(c: Column | str) -> Column:
    """Logistic function with the input clamped to +/-500 to avoid overflow."""
    return 1.0 / (1.0 + F.exp(-clip(c, -500.0, 500.0)))


def iso_timestamp(c: Column | str) -> Column:
    """ISO text with six fractional digits, for a timestamp_ntz column."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def utc_wall_time(c: Column | str) -> Column:
    """An instant (timestamp) as timestamp_ntz wall time in UTC, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(c).cast("timestamp_ntz"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Rational approximation of the standard normal quantile (P. J. Acklam, 2003),
# relative error below 1.2e-9: coefficients for the central and tail regions.
_ACKLAM_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02,
             -3.066479806614716e01, 2.506628277459239e00]
_ACKLAM_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01,
             -1.328068155288572e01]
_ACKLAM_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00,
             4.374664141464968e00, 2.938163982698783e00]
_ACKLAM_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[0])
    for c in coefs[1:]:
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column | str) -> Column:
    """Inverse of the standard normal distribution function for 0 < p < 1."""
    p = _col(p)
    low = 0.02425
    q_low = F.sqrt(-2 * F.log(p))
    q_high = F.sqrt(-2 * F.log(1 - p))
    q = p - 0.5
    r = q * q
    central = _poly(_ACKLAM_A, r) * q / (_poly(_ACKLAM_B, r) * r + 1)
    lower = _poly(_ACKLAM_C, q_low) / (_poly(_ACKLAM_D, q_low) * q_low + 1)
    upper = -_poly(_ACKLAM_C, q_high) / (_poly(_ACKLAM_D, q_high) * q_high + 1)
    return F.when(p < low, lower).when(p > 1 - low, upper).otherwise(central)
