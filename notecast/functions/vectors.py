"""SQL expressions for arithmetic on arrays of doubles.

Spark re-evaluates an expression inside a lambda for every element. Arguments called ``array_name``
or described as *names* are used inside lambdas, so they must be columns or ``let`` bindings.
"""

EMPTY_DOUBLE_ARRAY = "CAST(array() AS ARRAY<DOUBLE>)"


def let(*, then: str, **bindings: str) -> str:
    """Evaluate each binding once, in order, and evaluate ``then`` with the bindings in scope."""
    for name, value in reversed(bindings.items()):
        then = f"transform(array({value}), {name} -> {then})[0]"
    return then


def is_finite(value: str) -> str:
    """Check that ``value`` is not null, NaN or infinite. The result is never null."""
    return f"(abs({value}) < double('inf')) IS TRUE"


def collect_in_order(value: str, order_by: str, where: str = "true") -> str:
    """Collect a group's values into an array sorted by ``order_by``. Group size must be bounded."""
    entry = (
        f"CASE WHEN {where} THEN struct({order_by} AS position, {value} AS value) END"
    )
    return f"sort_array(collect_list({entry})).value"


def total(values: str) -> str:
    """Sum the elements of ``values``."""
    return f"aggregate({values}, 0D, (_sum, _term) -> _sum + _term)"


def dot(weights: str, array_name: str) -> str:
    """Compute the dot product of ``weights`` and ``array_name``, zero-padding the latter."""
    return total(
        f"transform({weights}, (_weight, _at) -> _weight * nvl(get({array_name}, _at), 0D))"
    )


def drop_first(array_name: str, count: str | int) -> str:
    """Drop the first ``count`` elements of an array."""
    return f"slice({array_name}, {count} + 1, size({array_name}))"


def subtract_mean(array_name: str) -> str:
    """Center an array by subtracting its mean from each element."""
    mean = f"try_divide({total(array_name)}, size({array_name}))"
    return let(_mean=mean, then=f"transform({array_name}, _value -> _value - _mean)")


def differences(array_name: str) -> str:
    """Compute the first differences of an array."""
    return f"transform({drop_first(array_name, 1)}, (_value, _at) -> _value - {array_name}[_at])"


def linear_recurrence(weights: str, history: str, inputs: str) -> str:
    """Evaluate ``y(t) = input(t) + sum(weights[i] * y(t - 1 - i))``, producing one value per input.

    ``weights`` and ``inputs`` must be names. ``history`` contains the prior values, oldest first.
    """
    return f"""aggregate(
        {inputs},
        reverse({history}),
        (_newest_first, _input) -> concat(
            array(_input + {dot(weights, "_newest_first")}), _newest_first
        ),
        _newest_first -> reverse(slice(_newest_first, 1, size({inputs})))
    )"""
