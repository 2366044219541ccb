"""Repeatable uniform draws from a seeded hash of a row key.

``rand()`` and ``randomSplit`` depend on partitioning, so a lost executor or a
different partition count would change a sample.  ``uniform(seed, key)`` is a
pure function of the key: the first 32 bits of ``md5(seed ':' key)`` / 2**32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
