"""Names of the runnable jobs, for the command line."""

from __future__ import annotations

from cabweather.plans import (
    analytics,
    combined_analyses,
    companies,
    extract,
    fares,
    forecast,
    ingest,
    models,
    movement,
    precipitation,
    quality,
    refresh,
    source_extracts,
    split,
    stations,
    trip_weather,
)
from cabweather.streaming import jobs as streaming

_MODULES = (analytics, combined_analyses, companies, extract, fares, forecast, ingest, models,
            movement, precipitation, quality, refresh, source_extracts, split, stations, trip_weather, streaming)

# Functions of (spark, tables_dir) that are building blocks, not jobs.
_HELPERS = {"observation_stream", "table_stream", "trip_stream", "run_window"}

# Job functions take (spark, tables_dir, ...) and return a DataFrame.
JOBS = {
    name: getattr(module, name)
    for module in _MODULES
    for name in dir(module)
    if not name.startswith("_") and name not in _HELPERS and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "tables_dir")
}
