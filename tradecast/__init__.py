"""Purchase prediction from search-advertising logs, as Spark jobs.

Modules are grouped by role:

- ``sources``: reading the typed log, delivered text lines, the keyed record
  store, and saving/loading fitted state.
- ``functions``: column-level building blocks (hashes, tokens, characters,
  vector math).
- ``operators``: table-level steps (filters, vocabularies, encoders, layouts,
  scaling, splits, models, metrics).
- ``plans``: end-to-end jobs and their named entry points.
- ``streaming``: the same scoring and ingest as Structured Streaming jobs.
"""

__version__ = "0.1.0"
