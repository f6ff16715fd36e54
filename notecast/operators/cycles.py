"""Detect each series' cycle length from its periodogram instead of assuming a calendar period.

The Fourier sums use only observed buckets, because interpolation would attenuate short cycles and
introduce spurious long ones. Grouping by product and frequency reuses the partitioning by product,
so the terms are generated and aggregated in a single stage without a shuffle.
"""

from pyspark.sql import DataFrame

from notecast.functions.statistics import CONSTANT_VARIANCE_THRESHOLD
from notecast.operators.formulas import derive_columns, to_aliased_columns
from notecast.operators.series import SERIES_WINDOW

# With fewer repetitions, a cycle is indistinguishable from a nonlinear trend.
MIN_CYCLES = 3
# Accepted probability of detecting a cycle in pure noise.
FALSE_ALARM_RATE = 0.01
# Powers within this tolerance are tied; ties resolve to the longer period.
POWER_TIE_TOLERANCE = 1e-6
PHASE_ANGLE_SQL = "2 * pi() * (bigint(cycles) * bucket % n) / n"


def detrend(buckets: DataFrame) -> DataFrame:
    """Add the least-squares trend ``line``, its residual ``deviation`` and the series length ``n``.

    ``n`` includes missing buckets.
    """
    slope = f"nvl(regr_slope(value, bucket) {SERIES_WINDOW}, 0D)"
    return derive_columns(
        buckets,
        {
            "n": f"max(bucket) {SERIES_WINDOW} + 1",
            "line": f"avg(value) {SERIES_WINDOW} + {slope} * (bucket - avg(bucket) {SERIES_WINDOW})",
        },
        {"deviation": "value - line"},
    )


def compute_periodogram(buckets: DataFrame) -> DataFrame:
    """Compute the spectral ``power`` of each series at each integer number of ``cycles``.

    ``buckets`` is the output of ``aggregate_buckets``. Power averages 1 for pure noise. A series
    that is too short or perfectly linear yields one row with null ``cycles`` and ``power``.
    """
    has_spectrum = (
        f"n >= {2 * MIN_CYCLES} AND energy / observed >= {CONSTANT_VARIANCE_THRESHOLD}"
    )
    fourier_terms = derive_columns(
        detrend(buckets),
        {
            "observed": f"int(count(*) {SERIES_WINDOW})",
            "energy": f"sum(deviation * deviation) {SERIES_WINDOW}",
        },
        {
            "cycles": f"explode_outer(if({has_spectrum}, sequence({MIN_CYCLES}, int(n / 2)), NULL))"
        },
    )
    squared_magnitude = " + ".join(
        f"pow(sum(deviation * {trig_fn}({PHASE_ANGLE_SQL})), 2)"
        for trig_fn in ("cos", "sin")
    )
    return fourier_terms.groupBy("product", "frequency", "n", "observed", "cycles").agg(
        *to_aliased_columns(power=f"try_divide({squared_magnitude}, max(energy))")
    )


def find_dominant_cycles(
    spectrum: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Find each series' peak in the ``compute_periodogram`` output, with its ``period`` in buckets.

    ``periodic`` flags statistically significant peaks: at each frequency tested, the power of pure
    noise exceeds ``x`` with probability ``exp(-x)``.
    """
    if not 0 < false_alarm_rate < 1:
        raise ValueError("false_alarm_rate must be between 0 and 1")
    num_frequencies = f"n DIV 2 - {MIN_CYCLES - 1}"
    return (
        derive_columns(spectrum, {"greatest": f"max(power) {SERIES_WINDOW}"})
        .filter(f"power IS NULL OR power >= greatest - {POWER_TIE_TOLERANCE}")
        .groupBy("product", "frequency", "n", "observed")
        .agg(
            *to_aliased_columns(
                cycles="min(cycles)",
                period="n / min(cycles)",
                power="min_by(power, cycles)",
            )
        )
        .selectExpr(
            "*",
            f"(power > ln(({num_frequencies}) / {false_alarm_rate}D)) IS TRUE AS periodic",
        )
    )


def decompose_cycles(
    buckets: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Add each series' trend ``line``, dominant ``period``, ``cycle`` and ``adjusted`` value.

    ``cycle`` is the sinusoid of that period that best fits the detrended values, and ``adjusted``
    is ``value - cycle``. Non-periodic series have a null ``period`` and a ``cycle`` of 0.
    """
    significant_cycles = find_dominant_cycles(
        compute_periodogram(buckets), false_alarm_rate
    ).filter("periodic")
    # Use a sort-merge join, since both sides are already partitioned by product.
    peaks = significant_cycles.select("product", "cycles", "period").hint("merge")
    cross_products = {"cc": "_c * _c", "cs": "_c * _s", "ss": "_s * _s"}
    cross_products |= {"dc": "deviation * _c", "ds": "deviation * _s"}
    full_rank_fit = (
        "((_dc * _ss - _ds * _cs) * _c + (_ds * _cc - _dc * _cs) * _s) / _determinant"
    )
    # Sine and cosine are collinear at a period of two, or when missing buckets align with the cycle.
    collinear_fit = "(_dc * _c + _ds * _s) / (_cc + _ss)"
    decomposed_df = derive_columns(
        detrend(buckets).join(peaks, "product", "left"),
        {"_c": f"cos({PHASE_ANGLE_SQL})", "_s": f"sin({PHASE_ANGLE_SQL})"},
        {
            f"_{name}": f"sum({expr}) {SERIES_WINDOW}"
            for name, expr in cross_products.items()
        },
        {"_determinant": "_cc * _ss - _cs * _cs"},
        {
            "cycle": f"nvl(if(_determinant > {POWER_TIE_TOLERANCE}, {full_rank_fit}, {collinear_fit}), 0D)"
        },
        {"adjusted": "value - cycle"},
    )
    return decomposed_df.select(*buckets.columns, "line", "period", "cycle", "adjusted")
