"""Spark analytics for online-shop activity, transaction and catalog data.

The package answers the shop's standard questions (most engaged users,
conversion and revenue per category, peak purchase hours, best-selling
products per category) and the checks around them (duplicates, bad exports,
catalog changes), as DataFrame transformations that Spark plans and runs at
any scale. ``basketflow.analyses`` holds one ready-to-run function per
analysis; the building blocks live in ``plans``, ``operators``, ``functions``,
``sources``, ``sinks`` and ``streaming``.
"""

__all__ = ["analyses"]
