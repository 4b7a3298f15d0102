"""Registry of query functions by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from plenaria.queries import bills, dashboard, event_base, learning, people, transcripts

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (transcripts, event_base, dashboard, bills, people, learning)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
