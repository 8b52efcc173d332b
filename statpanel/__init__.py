"""statpanel: periodic official statistics on Spark.

Published tables of counts and rates by period, area and category are cleaned,
reshaped, compared, ranked, quality-scored and published as star schemas, marts
and audited extracts. Every operator is a lazy ``DataFrame -> DataFrame``
transformation; nothing is collected to the driver.
"""

__version__ = "0.1.0"
