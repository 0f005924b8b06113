"""martloom: a PySpark warehouse loader and customer report mart for a handmade-goods marketplace.

Four differently shaped order feeds are conformed, de-duplicated and upserted into a
star schema with stable warehouse ids; a monthly per-customer report mart is kept up
to date from a load-time watermark, so that an incremental refresh equals a rebuild.
"""

__version__ = "0.1.0"
