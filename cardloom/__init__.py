"""cardloom: a PySpark pipeline that turns a trading-card catalogue's raw landings
(set manifest, HTTP fetch log, landed JSON card files and CSV price feeds) into
validated silver tables and a gold star schema.

Every step is a DataFrame -> DataFrame function; reading and writing stay at the
edges (``cardloom.sources`` and ``cardloom.workspace``)."""

__all__ = ["__version__"]
__version__ = "0.1.0"
