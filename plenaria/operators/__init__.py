"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Operators take three kinds of input: raw events as stored, with every field still a string;
``events``, the output of ``cleaning.clean_events``; and title dates, the output of
``dating.title_dates``. Results cover all councils at once.
"""
