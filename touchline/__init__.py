"""Spark-native warehouse for football match results.

Landed match files are loaded insert-only into a bronze table that keeps every
raw payload, unpacked into typed staging views, and modelled into league,
season, team, referee and calendar dimensions, a match fact, a referee bridge
and cumulative standings per matchday, with data-quality checks and profiling
that all run as Spark jobs.
"""

__version__ = "0.1.0"
