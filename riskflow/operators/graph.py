"""Connected groups of card accounts that share a device.

The graph is bipartite: card1 values on one side, cleaned device strings on
the other, an edge wherever a transaction of the card has a session on the
device. Components are found with alternating large-star and small-star
rounds over the distinct edge table, each a few joins and grouped minimums;
each round is checkpointed into the shared folder so lineage stays short, and
the loop runs until the edges stop changing. A device shared by very many
cards only costs a grouped minimum (partial-aggregated map-side) and one edge
per card, never all pairs of its cards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow import config as cfg
from riskflow.session import materialize


def clean_device(c: str = "DeviceInfo"):
    """Device string trimmed of surrounding white space and lower-cased; empty becomes NULL."""
    d = F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    return F.when(d == "", F.lit(None).cast("string")).otherwise(d)


def card_device_edges(txns: DataFrame, sessions: DataFrame, card: str = "card1") -> DataFrame:
    """Distinct (card, device) pairs linked through a transaction's sessions."""
    cards = txns.where(F.col(card).isNotNull()).select(cfg.KEY, F.col(card).alias("card"))
    devices = sessions.select(cfg.KEY, clean_device().alias("device")).where(F.col("device").isNotNull())
    return cards.join(devices, cfg.KEY).select("card", "device").distinct()


def _node(kind: int, card: Column | None, device: Column | None) -> Column:
    """A graph node as an orderable struct; cards (kind 0) sort before devices (kind 1)."""
    return F.struct(F.lit(kind).alias("kind"), (card if card is not None else F.lit(None)).cast("double").alias("card"),
                    (device if device is not None else F.lit(None)).cast("string").alias("device"))


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its closed neighbourhood."""
    sym = _symmetric(edges)
    mins = sym.groupBy("src").agg(F.min("dst").alias("_m"))
    return sym.join(mins, "src").where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.least("src", "_m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    sym = _symmetric(edges)
    down = sym.where(F.col("dst") <= F.col("src"))
    mins = down.groupBy("src").agg(F.min("dst").alias("_m"))
    relinked = down.join(mins, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    own = mins.select("src", F.col("_m").alias("dst"))
    return relinked.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node on an edge: root is the smallest node of its component.

    ``edges`` has struct columns ``src`` and ``dst``. Alternating large-star and
    small-star rounds turn every component into a star around its smallest node
    in O(log^2 n) rounds; each round is joins and grouped minimums only, never
    all pairs of a group, and is checkpointed into the shared folder. The loop
    ends when a round leaves the edge set unchanged.
    """
    current = materialize(edges.where(F.col("src") != F.col("dst")).distinct())
    while True:
        nxt = materialize(_small_star(_large_star(current)))
        unchanged = nxt.exceptAll(current).unionByName(current.exceptAll(nxt)).limit(1).count() == 0
        current = nxt
        if unchanged:
            break
    # In a star every edge joins a node to the root; roots themselves appear only as targets.
    sym = _symmetric(current)
    roots = sym.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("root"))
    return roots.select(F.col("src").alias("node"), "root")


def shared_entity_components(txns: DataFrame, sessions: DataFrame, card: str = "card1") -> DataFrame:
    """Per card1: its component id (smallest card1 in it), cards and devices in the component."""
    nodes = txns.where(F.col(card).isNotNull()).select(F.col(card).alias("card")).distinct()
    edges = card_device_edges(txns, sessions, card)
    graph = edges.select(_node(0, F.col("card"), None).alias("src"), _node(1, None, F.col("device")).alias("dst"))
    roots = connected_components(graph)
    # Every device touches a card and cards sort first, so a root is always the component's smallest card.
    labelled = roots.select(F.col("node.kind").alias("kind"), F.col("node.card").alias("card"),
                            F.col("root.card").alias("label"))
    card_labels = nodes.join(labelled.where(F.col("kind") == 0).select("card", "label"), "card", "left").select(
        "card", F.coalesce("label", "card").alias("label"))
    sizes = labelled.groupBy("label").agg(
        F.count(F.when(F.col("kind") == 0, 1)).cast("bigint").alias("component_cards"),
        F.count(F.when(F.col("kind") == 1, 1)).cast("bigint").alias("component_devices"))
    return card_labels.join(sizes, "label", "left").select(
        F.col("card").alias(card), F.col("label").alias("component_id"),
        F.coalesce("component_cards", F.lit(1).cast("bigint")).alias("component_cards"),
        F.coalesce("component_devices", F.lit(0).cast("bigint")).alias("component_devices"))
