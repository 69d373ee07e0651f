"""Campaign analytics on Spark.

Builds advertising-campaign report tables (spend and bidding, creative
coverage, audience and asset performance, conversion measurement) from
landed ad-platform exports, fetched exchange-rate and video payloads, and
audits accounts against best-practice rules. Every operator is a function
from DataFrames to DataFrames written with Spark's built-in expressions.
"""

from datetime import date

DEFAULT_AS_OF = date(2027, 1, 1)

__all__ = ["DEFAULT_AS_OF"]
