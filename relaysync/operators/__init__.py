"""DataFrame-to-DataFrame building blocks of the sync workload.

Each operator is lazy and returns a DataFrame; writing is left to
``relaysync.sources.sinks`` so operators compose into one plan per table.
"""
