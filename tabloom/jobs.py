"""The jobs by name, for running them from the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function of the plans and streaming modules, keyed by its name."""
    from tabloom.plans import listing, models, passengers, prices, quotes, telemetry, text, training, upload
    from tabloom.streaming import feeds

    prefixes = ("telemetry_", "listing_", "prepared_", "passenger_", "quote_", "text_", "upload_")
    found: dict[str, Callable] = {}
    for module in (telemetry, training, models, listing, prices, upload, passengers, quotes, text, feeds):
        for name, obj in vars(module).items():
            if name.startswith(prefixes) and inspect.isfunction(obj) and obj.__module__ == module.__name__:
                params = list(inspect.signature(obj).parameters)
                if params[:2] == ["spark", "base"]:
                    found[name] = obj
    return dict(sorted(found.items()))
