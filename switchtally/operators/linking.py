"""Group clients that share phone numbers or email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.operators.dimensions import ACCOUNT_COLUMNS, deduplicate_by_key
from switchtally.operators.profiles import build_phone_directory
from switchtally.runtime import iterate


def _with_min_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add a ``least`` column holding the minimum ``value`` per key.

    Aggregating and joining back lets Spark split skewed keys, which a window does not.
    """
    min_values = df.groupBy(key).agg(
        F.max(key).alias("_key"), F.min(value).alias("least")
    )
    return df.join(min_values.select(F.col("_key").alias(key), "least"), key)


def _run_star_contraction(links: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges from ``node`` to a smaller ``parent``."""
    node, parent = F.col("node"), F.col("parent")
    min_parents = links.groupBy(node).agg(
        F.max(node).alias("hub"), F.min(parent).alias("above")
    )
    large_star_edges = links.join(
        min_parents.drop("node"), parent == F.col("hub"), "left"
    ).select("node", F.coalesce("above", "parent").alias("parent"))
    # Small-star step: connect each node and its other parents to its minimum parent.
    source_node = F.when(parent == F.col("least"), node).otherwise(parent)
    return (
        _with_min_per_key(large_star_edges, "node", "parent")
        .select(source_node.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.sum("is_child").alias("parents"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("parents") > 0) & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``parent``, the minimum node in its component.

    Root nodes are omitted from the output. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never increases, and the
    number of iterations is logarithmic in the length of the longest path.
    """
    src, dst = (F.col(name) for name in edges.columns)
    links = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return iterate(links.distinct(), _run_star_contraction, _is_star_forest)


def group_linked_clients(
    accounts: DataFrame, persons: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each client's group ID (the group's minimum client ID) and group size.

    Clients sharing a phone number or email are linked to their minimum ID rather than pairwise,
    so even a placeholder number shared by millions produces at most one edge per client.
    """
    client_id = F.col("user_id").alias("id_client")
    phones = build_phone_directory(persons, companies).select(
        "id_client", F.lit("tel").alias("kind"), F.col("digits").alias("value")
    )
    emails = deduplicate_by_key(accounts, ACCOUNT_COLUMNS).select(
        client_id,
        F.lit("mailto").alias("kind"),
        F.lower(F.trim("email")).alias("value"),
    )
    contacts = (
        phones.unionByName(emails)
        .filter(F.col("value") != "")
        .select("id_client", F.concat_ws(":", "kind", "value").alias("contact"))
    )
    edges = _with_min_per_key(contacts, "contact", "id_client").select(
        "id_client", "least"
    )

    clients = (
        accounts.select(client_id)
        .union(persons.select(client_id))
        .union(companies.select(client_id))
    )
    members = (
        clients.distinct()
        .join(connected_components(edges), F.col("id_client") == F.col("node"), "left")
        .select("id_client", F.coalesce("parent", "id_client").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        F.min("id_client").alias("leader"), F.count("*").alias("group_size")
    )
    members_with_size = members.join(
        group_sizes.drop("group_id"), F.col("group_id") == F.col("leader")
    )
    return members_with_size.select("id_client", "group_id", "group_size")
