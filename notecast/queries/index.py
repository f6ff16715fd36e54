"""Registry of all built-in queries, keyed by name."""

import inspect

from notecast.queries import (
    cadence,
    charts,
    forecasts,
    models,
    notes,
    pages,
    series,
    streams,
)

QUERIES = {
    name: query
    for module in (pages, notes, charts, cadence, series, models, forecasts, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
