"""Registry of all jobs that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect

from landlattice.plans import (
    addresses,
    covers,
    deliveries,
    edits,
    floods,
    grids,
    imagery,
    indexing,
    maps,
    quality,
    roads,
    scenes,
    stored,
)
from landlattice.streaming import edits as edit_streams
from landlattice.streaming import floods as flood_streams
from landlattice.streaming import imagery as imagery_streams

_BATCH_MODULES = (
    deliveries,
    quality,
    indexing,
    stored,
    covers,
    floods,
    addresses,
    roads,
    edits,
    maps,
    scenes,
    imagery,
    grids,
)

JOBS = {
    name: function
    for module in (*_BATCH_MODULES, flood_streams, edit_streams, imagery_streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
