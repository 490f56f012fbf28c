"""PageRank over the payment graph."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.graph.payments import aggregate_tx_parties, build_payment_edges
from chainloom.operators.coins import aggregate_coins
from chainloom.operators.frames import union_by_name
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import StagedTable, materialize, stage

ITERATIONS = 20
DAMPING = 0.85
EDGES_PER_SLICE = 10_000
_MIN_EDGES_PER_TASK = 50_000


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = ITERATIONS,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Compute the PageRank ``score``, ``in_degree`` and ``out_degree`` of each node ``id``.

    ``edges`` must hold distinct ``sender`` and ``recipient`` pairs and be cheap to re-read. The
    scores of dangling nodes (no outgoing edges) are redistributed uniformly, so scores sum to 1.
    """
    endpoints = union_by_name(
        nodes.select("id"),
        edges.selectExpr("sender as id", "true as sends"),
        edges.selectExpr("recipient as id", "true as receives"),
    )
    degrees = stage(
        endpoints.groupBy("id")
        .agg(
            F.expr("count(receives) as in_degree"), F.expr("count(sends) as out_degree")
        )
        .selectExpr("*", f"ceil(out_degree / {edges_per_slice}) as slices"),
        edges=F.expr("coalesce(sum(out_degree), 0)"),
    )
    partitioned_edges = _partition_edges(edges, degrees).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    # A node's score is the uniform ``base_score`` plus the damped ``inflow`` from incoming edges.
    node_count = max(degrees.rows, 1)
    base_score = 1 / node_count
    inflows = degrees.frame.selectExpr("id", "slices", "0D as inflow").limit(0)
    previous = None
    try:
        for _ in range(iterations):
            current = stage(
                _propagate_rank(partitioned_edges, inflows, base_score),
                passed=F.sum("inflow"),
            )
            if previous:
                previous.discard()
            inflows, previous = current.frame, current
            base_score = (1 - (current.measures["passed"] or 0)) / node_count
    finally:
        partitioned_edges.unpersist()
    return degrees.frame.join(inflows, "id", "left").selectExpr(
        "id",
        f"{base_score}D + coalesce(inflow, 0D) as score",
        "in_degree",
        "out_degree",
    )


def _partition_edges(edges: DataFrame, degrees: StagedTable) -> DataFrame:
    """Pre-partition the edges by join key to avoid shuffling them in every iteration.

    Each sender's edges are salted into slices based on its out-degree, spreading hubs across tasks.
    """
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        degrees.measures["edges"] // _MIN_EDGES_PER_TASK + 1, max_partitions
    )
    senders = degrees.frame.selectExpr("id as sender", "out_degree", "slices")
    recipients = degrees.frame.selectExpr(
        "id as recipient", "slices as recipient_slices"
    )
    return (
        edges.join(senders, "sender")
        .join(recipients, "recipient")
        .selectExpr(
            "sender as id",
            "pmod(xxhash64(recipient), slices) as slice",
            "1 / out_degree as share",
            "recipient",
            "recipient_slices",
        )
        .repartition(num_partitions, "id", "slice")
        .sortWithinPartitions("id", "slice")
    )


def _propagate_rank(
    partitioned_edges: DataFrame, inflows: DataFrame, base_score: float
) -> DataFrame:
    salted_inflows = inflows.where("slices > 0").selectExpr(
        "id", "explode(sequence(0, slices - 1)) as slice", "inflow"
    )
    incoming_rank_expr = (
        f"{base_score}D * sum(share) + coalesce(sum(inflow * share), 0D)"
    )
    return (
        partitioned_edges.join(salted_inflows, ["id", "slice"], "left")
        .groupBy("recipient", "recipient_slices")
        .agg(F.expr(f"{DAMPING}D * ({incoming_rank_expr})"))
        .toDF("id", "slices", "inflow")
    )


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every address in the payment graph."""
    dataset = Dataset(spark, data_dir)
    coins = materialize(aggregate_coins(dataset["outputs"]))
    # Numeric IDs are far cheaper to shuffle than addresses. Materialize them to keep them stable.
    address_ids = materialize(
        coins.select("address")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    encoded_coins = (
        coins.join(address_ids, "address")
        .drop("address")
        .withColumnRenamed("id", "address")
    )
    payments = build_payment_edges(
        materialize(aggregate_tx_parties(materialize(encoded_coins), dataset["inputs"]))
    )
    edges = (
        payments.where("sender != recipient").select("sender", "recipient").distinct()
    )
    return address_ids.join(page_rank(address_ids, materialize(edges)), "id").drop("id")
