"""Graph analytics on accounts linked by shared holders, shared counterparties and payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.marts.facts import get_account_holders, with_loan_outcome
from ledgermart.operators.graphs import (
    group_by_shared_hubs,
    find_nearest_sources,
    pagerank,
)
from ledgermart.operators.joins import lookup_join
from ledgermart.sources.scratch import checkpoint, materialize
from ledgermart.staging.ledger import counterparty, is_debit, transfers

# Counterparties with more accounts are treated as employers or utilities and do not link accounts.
MAX_PRIVATE_ACCOUNTS = 10


def holder_groups(rights: DataFrame) -> DataFrame:
    """Find connected components of accounts with shared holders, with account and client counts."""
    holders = get_account_holders(rights).select("account_id", "client_id")
    edges = checkpoint(holders.toDF("member", "hub"))
    groups = group_by_shared_hubs(edges)
    # All of a client's accounts are in the same group, so any one of them identifies that group.
    clients = (
        edges.groupBy("hub")
        .agg(F.min("member").alias("member"))
        .groupBy("member")
        .count()
    )
    sizes = (
        groups.join(clients, "member")
        .groupBy("group_id")
        .agg(F.sum("count").alias("clients"))
    )
    return lookup_join(groups, checkpoint(sizes), ["group_id"]).select(
        F.col("member").alias("account_id"),
        "group_id",
        F.col("group_size").alias("group_accounts"),
        F.col("clients").alias("group_clients"),
    )


def counterparty_clusters(postings: DataFrame) -> DataFrame:
    """Find connected components of accounts that share private counterparties.

    An isolated account forms its own cluster.
    """
    edges = _account_counterparty_edges(postings)
    clusters = group_by_shared_hubs(_private_counterparty_edges(edges))
    return (
        edges.select("member")
        .distinct()
        .join(clusters, "member", "left")
        .select(
            F.col("member").alias("account_id"),
            F.coalesce("group_id", "member").alias("cluster_id"),
            F.coalesce("group_size", F.lit(1)).alias("cluster_accounts"),
        )
    )


def troubled_loan_exposure(
    loans: DataFrame, postings: DataFrame, max_hops: int = 4
) -> DataFrame:
    """Find accounts within ``max_hops`` of one with a troubled loan, via private counterparties."""
    troubled_loans = with_loan_outcome(loans).filter("is_troubled")
    sources = troubled_loans.select(F.col("account_id").alias("member")).dropna()
    reachable = find_nearest_sources(
        _private_counterparty_edges(_account_counterparty_edges(transfers(postings))),
        sources,
        max_hops,
    )
    return reachable.toDF("account_id", "hops", "nearest_source")


def payment_network_rank(postings: DataFrame, iterations: int = 20) -> DataFrame:
    """Score accounts and counterparties with PageRank, weighting edges by transfer amount."""
    account = F.col("account_id").cast("string")
    partner = counterparty()
    edges = (
        transfers(postings)
        .filter(F.col("amount") > 0)
        .groupBy(
            F.when(is_debit(), account).otherwise(partner).alias("source"),
            F.when(is_debit(), partner).otherwise(account).alias("target"),
        )
        .agg(F.sum("amount").alias("weight"))
    )
    node_kind = F.when(F.col("node").contains("/"), "counterparty").otherwise("account")
    scores = pagerank(edges, iterations)
    return scores.select(
        node_kind.alias("node_kind"), F.col("node").alias("node_id"), "score"
    )


def _account_counterparty_edges(postings: DataFrame) -> DataFrame:
    """Return distinct pairs of account (``member``) and counterparty (``hub``, null if none)."""
    edges = postings.select(
        F.col("account_id").alias("member"), counterparty().alias("hub")
    )
    return materialize(edges.distinct(), "dealings")


def _private_counterparty_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.dropna()
    hubs = (
        valid_edges.groupBy("hub")
        .count()
        .filter(F.col("count").between(2, MAX_PRIVATE_ACCOUNTS))
    )
    return materialize(
        lookup_join(valid_edges, checkpoint(hubs), ["hub"], "semi"), "links"
    )
