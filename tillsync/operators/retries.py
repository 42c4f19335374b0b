"""Requests whose answers failed and that nothing has settled since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST = ["dataset", "kind", "start_date", "end_date", "request_offset"]


def requests_to_repeat(opened: DataFrame) -> DataFrame:
    """Requests to send again, one row each, in the columns of a request and with what went wrong.

    An answer fails if it cannot be loaded, and a later one to the same request
    that can be loaded settles it.  A request for several sites is settled site
    by site, and those left are asked for together.  ``failures`` counts the
    failed answers since the last good one; ``reason`` is the latest one's.
    """
    bad = F.col("reason").isNotNull()
    asked = opened.select(*REQUEST, F.explode_outer(F.array_distinct("site_codes")).alias("site_code"), "received_at", "reason")
    good = F.max(F.when(~bad, F.col("received_at")))
    last = F.max(F.when(bad, F.struct("received_at", "reason")))
    times = F.collect_list(F.when(bad, F.col("received_at")))
    per_site = (asked.groupBy(*REQUEST, "site_code").agg(good.alias("good_at"), last.alias("last"), times.alias("failed"))
                .filter(F.col("last").isNotNull() & ~F.coalesce(F.col("good_at") > F.col("last.received_at"), F.lit(False))))
    since = F.filter("failed", lambda t: F.col("good_at").isNull() | (t >= F.col("good_at")))
    return (per_site.withColumn("since", since).groupBy(*REQUEST)
            .agg(F.array_sort(F.collect_set("site_code")).alias("site_codes"), F.max(F.size("since")).cast("bigint").alias("failures"),
                 F.min(F.array_min("since")).alias("first_failed"), F.max("last").alias("last"))
            .select(*REQUEST, F.when(F.size("site_codes") > 0, F.col("site_codes")).alias("site_codes"), "failures", "first_failed",
                    F.col("last.received_at").alias("last_failed"), "last.reason"))
