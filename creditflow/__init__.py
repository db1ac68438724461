"""creditflow: multi-touch marketing attribution on Spark.

Raw feed pages of campaigns, ad spend, touchpoints and orders are validated
with native column expressions, deduplicated, quarantined with a readable
reason and upserted into snapshot tables; orders are stitched to the same
user's touches inside a lookback window and their revenue is split under five
attribution models with exact unit and cent apportionment; rollups, audits and
streaming variants are plain DataFrame functions.
"""

__version__ = "0.1.0"
