"""codetrawl: audit large collections of notebook source for Spark anti-patterns.

The library turns a workspace crawl, per-run notebook exports and recorded model
replies into three tables (notebook inventory, analysis results, optimization
patterns) and a set of reports over them.  Every step is a DataFrame
transformation, so the work is partitioned and shuffled by Spark rather than
looped over on the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
