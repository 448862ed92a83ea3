"""Configured wiki addresses: scheme, host and corpus name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.functions.text import strip_white_space

DEFAULT_SCHEME = "https"


def normalize_sites(wikis: DataFrame) -> DataFrame:
    """wiki_id, scheme, host, name for each configured address.

    A scheme needs '://'; without one the scheme is https and the whole address
    is the rest.  The host runs to the first '/', port and case kept.  The
    corpus name is the override when given, else the host with dots as dashes.
    """
    addr = strip_white_space(F.col("address"))
    has_scheme = F.instr(addr, "://") > 0
    scheme = F.when(has_scheme, F.substring_index(addr, "://", 1)).otherwise(
        F.lit(DEFAULT_SCHEME)
    )
    rest = F.when(
        has_scheme, F.expr("substr(address_clean, instr(address_clean, '://') + 3)")
    ).otherwise(addr)
    staged = wikis.withColumn("address_clean", addr)
    host = F.substring_index(rest, "/", 1)
    return staged.select(
        "wiki_id",
        scheme.alias("scheme"),
        host.alias("host"),
        F.coalesce(F.col("name_override"), F.translate(host, ".", "-")).alias("name"),
    )
