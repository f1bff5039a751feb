"""Phone number cleaning and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadgrid.settings import DIALLING_CODE, TOLL_FREE_PREFIXES

# SQL expression that removes spaces from the ``phone`` column.
CLEAN_PHONE = "replace(phone, ' ')"


def is_callable(phone_clean: Column) -> Column:
    """Check whether the number is present and not toll-free (those only reach an IVR menu). Never returns null."""
    national_number = F.replace(phone_clean, F.lit(DIALLING_CODE))
    is_reachable = phone_clean.isNotNull()
    for prefix in TOLL_FREE_PREFIXES:
        is_reachable &= ~national_number.startswith(prefix)
    return is_reachable
