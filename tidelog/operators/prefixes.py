"""Longest-prefix search among IPv4 addresses.

The addresses form a binary tree, in which every prefix is a node. A node is written as one number: a 1
followed by the bits of the prefix, so the root is 1 and an address itself has 33 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.enrich import join_dimension

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"^(?:{_BYTE}\.){{3}}{_BYTE}\z"
BITS = 32


def address_number(text: Column | str) -> Column:
    """The 32 bits of an address written as four decimal bytes; null for anything else."""
    text = F.col(text) if isinstance(text, str) else text
    number = F.aggregate(F.split(text, r"\."), F.lit(0).cast("bigint"), lambda n, byte: n * 256 + byte.cast("bigint"))
    return F.when(text.rlike(_ADDRESS), number)


def prefix_nodes(number: Column) -> Column:
    """The nodes of all prefixes of an address, from the root to the address itself."""
    return F.array(*(F.shiftright(number, BITS - bits) + F.lit(1 << bits) for bits in range(BITS + 1)))


def nearest_addresses(asked: DataFrame, known: DataFrame, address: str, value: str) -> DataFrame:
    """The known addresses that share the longest prefix with each address asked for.

    ``asked`` has distinct texts in ``address``; ``known`` has texts in ``address`` with a ``value``. Returns
    ``(address, prefix_bits, known, value)``: the length of the prefix, how many known addresses share it, and
    their value if it is the same for all. Texts that aren't addresses have no row, nor has any if nothing is known.

    Known addresses are summed up per node before they meet those asked for, which look up 33 nodes each. The sums
    are sent to every task if they are few, else a node that many look up is split by adaptive execution.
    """
    nodes = known.select(F.explode(prefix_nodes(address_number(address))).alias("node"), value).groupBy("node").agg(
        F.count("*").alias("known"), F.min(value).alias("least"), F.max(value).alias("greatest")
    )
    looked_up = asked.select(address, F.posexplode(prefix_nodes(address_number(address))).alias("prefix_bits", "node"))
    longest = F.max(F.struct("prefix_bits", "known", F.when(F.col("least") == F.col("greatest"), F.col("least")).alias(value)))
    return join_dimension(looked_up, nodes, "node", "inner").groupBy(address).agg(longest.alias("found")).select(address, "found.*")
