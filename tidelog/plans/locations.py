"""Jobs that maintain the geolocation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.enrich import join_dimension
from tidelog.operators.launches import keep_non_empty
from tidelog.operators.prefixes import nearest_addresses
from tidelog.plans.app_events import IP_GEO, accepted_events
from tidelog.session import materialize
from tidelog.sources.tables import read_table


def ip_province_suggest(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a province for each event IP that ``ip_geo`` can't answer, from the known addresses closest to it.

    Closest are those that share the most leading bits; ``known_ips`` counts them, and ``province`` is null unless
    they all agree. IPs that aren't IPv4 addresses are listed without a suggestion.
    """
    known = keep_non_empty(read_table(spark, folder, IP_GEO, spread=False).select("ip", "province"), "province")
    events = keep_non_empty(accepted_events(spark, folder, ["seq", "ip"]), "ip")
    missing = materialize(join_dimension(events.groupBy("ip").agg(F.count("*").alias("events")), known.select("ip"), "ip", "left_anti"))
    found = nearest_addresses(missing, known, "ip", "province").withColumnRenamed("known", "known_ips")
    return missing.join(found, "ip", "left").select(
        "ip", "events", "prefix_bits", F.coalesce("known_ips", F.lit(0)).cast("bigint").alias("known_ips"), "province"
    )
