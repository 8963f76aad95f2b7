"""Join keys derived from spot columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def program_key(channel_id: Column, banner_code: Column) -> Column:
    """``channel_id|banner_code`` with the channel written as a plain integer
    and a NULL part written as empty text, so the key is never NULL."""
    return F.concat(
        F.coalesce(channel_id.cast("bigint").cast("string"), F.lit("")),
        F.lit("|"),
        F.coalesce(banner_code, F.lit("")),
    )
