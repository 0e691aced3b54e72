"""Judges web captures by the block list that was in force when they were fetched.

A list is a log of dated entries that add or remove a domain. An entry holds
from its date until the next one of its domain. A capture is listed when its
host, or a domain above it, was on the list at the time of the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: The host of a URL: what follows the scheme and any user, up to a port, path, query or fragment.
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#\\]*\]|[^:/?#\\\s]*)"


def host_of(url: Column) -> Column:
    """The host of a URL in lower case without a closing dot; null if it has none.

    Crawled URLs often break the strict syntax, so only the part with the host is read.
    """
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), F.lit(""))


def domains_above(host: Column) -> Column:
    """The host itself and every domain above it."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def listed_periods(entries: DataFrame) -> DataFrame:
    """(domain, listed_from, listed_until) in which `entries` (domain, dated, listed) keep a domain on the list.

    listed is true where an entry adds the domain. Of entries of one domain and
    time, one that removes it wins. listed_until is excluded, and null where the
    last entry still holds. Entries with a null column are passed over.
    """
    domain = F.rtrim(F.lower(F.trim("domain")), F.lit("."))
    one = entries.dropna(subset=["domain", "dated", "listed"]).groupBy(domain.alias("domain"), "dated").agg(F.min("listed").alias("listed"))
    # The second key makes the join that follows shuffle this side anew, so that it can split frequent domains.
    log = Window.partitionBy("domain", F.length("domain")).orderBy("dated")
    return one.select("domain", F.col("dated").alias("listed_from"), F.lead("dated").over(log).alias("listed_until"), "listed").filter("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """`captures` (url, fetched_at, ...) with listed and the entry that decided.

    Returns row (the input row as a struct), listed, and domain and listed_from
    of the entry in force; of several, that of the longest domain. Hosts are
    judged once for each time of fetch, so a host with very many captures costs
    no more than others. Without a host or a time a capture is not listed.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in captures.columns])
    seen = captures.select(row.alias("row"), host_of(F.col("url")).alias("host"), F.col("fetched_at").alias("at"))
    asked = seen.dropna(subset=["host", "at"]).select("host", "at").distinct()
    in_force = (F.col("at") >= F.col("listed_from")) & (F.col("listed_until").isNull() | (F.col("at") < F.col("listed_until")))
    deciding = F.max(F.struct(F.length("domain").alias("length"), "domain", "listed_from")).alias("entry")
    judged = (
        asked.withColumn("domain", F.explode_outer(domains_above(F.col("host"))))
        .join(listed_periods(entries), "domain").filter(in_force).groupBy("host", "at").agg(deciding)
    )
    return seen.join(judged, ["host", "at"], "left").select(
        "row", F.col("entry").isNotNull().alias("listed"), "entry.domain", "entry.listed_from")
