"""Spark-native analytics for online-shop click and order events.

Raw event documents land as JSON lines, are loaded into a bronze table, and
are modelled into silver facts and dimensions and gold marts that a scheduled
refresh keeps current. Reports, quality checks and streaming jobs are plain
DataFrame functions built from Spark's own operators.

Subpackages:

* ``functions`` -- column expressions (JSON fields, time arithmetic, ratios).
* ``operators`` -- reusable DataFrame steps (flags, keyed replace, ranking,
  quality checks, sketches).
* ``sources`` -- landing files, bronze loading and the table store.
* ``plans`` -- table definitions, reports, analyses, full builds and refreshes.
* ``streaming`` -- Structured Streaming jobs.
"""

from shoplake.session import prepare_session, shared_dir

__all__ = ["prepare_session", "shared_dir"]
