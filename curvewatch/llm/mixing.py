"""Sample a corpus to target weights, using token budgets over a hierarchy such as domain, language and source.

The budget is allocated top-down. A node's shortfall is redistributed to its siblings, and only what they
cannot cover goes to their parent's siblings. Each leaf then contributes full epochs plus a partial epoch, a
prefix of a seeded random order. This reduces to one rank cutoff per leaf, so documents are filtered within
their partitions and no leaf needs a full sort.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from curvewatch.llm.columns import unique_column_name
from curvewatch.operators.ordering import add_row_number_per_key
from curvewatch.operators.skew import find_hot_keys
from curvewatch.sources.workspace import checkpoint

# Broadcast the whole leaf table up to this size. Above it, broadcast only leaves with more than HOT_SHARE of
# the documents, which bounds their number. The remaining leaves are small enough for a shuffle join.
MAX_BROADCAST_BYTES = 32 << 20
HOT_SHARE = 1e-4
_LEAF_OVERHEAD_BYTES = 128
_COPIES_PER_TASK = 100_000
# Log a warning if more than this fraction of the tokens cannot be sampled according to the weights.
SHORTFALL_TOLERANCE = 0.01

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the key that maps documents to nodes, and node weights relative to siblings.

    Unlisted nodes, including the null node, get the ``default`` weight. A weight of 0 excludes the node.
    """

    key: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError("weights must be finite and not negative")

    def name(self) -> Column:
        """Return the document's node name as a string column."""
        return (col(self.key) if isinstance(self.key, str) else self.key).cast("string")

    def weight(self, name: Column) -> Column:
        """Return the weight of the named node."""
        map_args = [
            lit(value)
            for node, weight in self.weights.items()
            for value in (node, float(weight))
        ]
        return coalesce(
            create_map(*map_args).cast("map<string, double>")[name],
            lit(float(self.default)),
        )


class Mixture:
    """A sample of documents weighted according to ``levels``.

    ``budget`` is the requested number of ``tokens`` and defaults to the corpus total. No document is sampled
    more than ``max_epochs`` times, rounded up, so a budget beyond that is not met. Documents are never split:
    each leaf takes the prefix that comes closest to its budget. Documents without tokens are excluded.

    The sampling order depends only on the seed and ``identity_cols``, not on the input layout. Rows in a leaf
    with equal values in those columns are counted separately and tie in rank; the prefix may include only some.
    """

    def __init__(
        self,
        docs: DataFrame,
        levels: Sequence[MixtureLevel],
        tokens: Column,
        budget: int | None = None,
        max_epochs: float = 2.0,
        seed: int = 0,
        identity_cols: Sequence[str] = ("doc_id", "text"),
    ):
        self._docs = docs
        self._tokens = tokens.cast("long")
        self._seed = seed
        self._leaf = unique_column_name(docs, "leaf")
        self._path = array(*[level.name() for level in levels])
        self._document = xxhash64(*identity_cols)
        doc_sizes = checkpoint(
            docs.select(self._path, self._document, self._tokens).toDF(
                "path", "document", "tokens"
            )
        )
        doc_sizes = doc_sizes.filter(col("tokens") > 0)
        supply = doc_sizes.groupBy("path").agg(
            F.sum("tokens").alias("supply"), count("*").alias("n_docs")
        )
        leaves = checkpoint(
            allocate_budget(checkpoint(supply), levels, budget, max_epochs)
        )
        leaf_bytes = octet_length(concat_ws("", "path")) + _LEAF_OVERHEAD_BYTES
        shortfall_expr = try_divide(
            F.sum(greatest(col("target") - col("budget"), lit(0))), F.sum("target")
        )
        totals = leaves.agg(F.sum("n_docs"), F.sum(leaf_bytes), shortfall_expr).first()
        self._n_docs, self._n_bytes, shortfall_ratio = (total or 0 for total in totals)
        if shortfall_ratio > SHORTFALL_TOLERANCE:
            _LOG.warning(
                "%.1f%% of the tokens cannot be had by weight in %g epochs",
                100 * shortfall_ratio,
                max_epochs,
            )

        epoch_cols = {
            "full_epochs": expr("budget div supply"),
            "remainder": expr("budget % supply"),
        }
        leaves = leaves.withColumns(epoch_cols)
        docs_with_leaf = self._with_leaf(doc_sizes, col("path"), leaves).select(
            "document", "tokens", f"{self._leaf}.*"
        )
        achieved = col("budget") + coalesce("excess", lit(0))
        self._leaves = checkpoint(
            leaves.join(
                _compute_cutoffs(docs_with_leaf, seed), "path", "left"
            ).withColumn("achieved", achieved)
        )

    def report(self) -> DataFrame:
        """Return per-leaf token counts: available ``supply``, weighted ``target``, ``budget`` and ``achieved``."""
        return self._leaves.select("path", "supply", "target", "budget", "achieved")

    def rows(self, epoch: str = "epoch", reported: Sequence[str] = ()) -> DataFrame:
        """Return one row per sampled copy of a document, with all its columns and a zero-based ``epoch`` index.

        Each leaf column listed in ``reported`` is added as ``leaf_<name>``.
        """
        docs_with_leaf = self._with_leaf(self._docs, self._path, self._leaves)
        leaf = col(self._leaf)
        rank = _epoch_rank(self._document, leaf["full_epochs"], self._seed)
        in_prefix = (rank < leaf["cutoff"]) | (
            (rank == leaf["cutoff"]) & (leaf["n_taken"] == leaf["n_tied"])
        )
        n_copies = when(
            self._tokens > 0, leaf["full_epochs"] + when(in_prefix, 1).otherwise(0)
        ).cast("int")
        sampled = docs_with_leaf.withColumn(
            epoch,
            explode(transform(array_repeat(lit(0), n_copies), lambda _, index: index)),
        )
        if not self._leaves.filter(
            col("n_taken").between(1, col("n_tied") - 1)
        ).isEmpty():
            tied = docs_with_leaf.filter(
                (rank == leaf["cutoff"])
                & (leaf["n_taken"] < leaf["n_tied"])
                & (self._tokens > 0)
            )
            sampled = sampled.union(
                self._some_copies(tied).withColumn(
                    epoch, leaf["full_epochs"].cast("int")
                )
            )
        return sampled.withColumns(
            {f"leaf_{name}": leaf[name] for name in reported}
        ).drop(self._leaf)

    def _with_leaf(
        self, rows: DataFrame, row_path: Column, leaves: DataFrame
    ) -> DataFrame:
        leaf = col(self._leaf)
        lookup = leaves.select(struct("*").alias(self._leaf))
        join_condition = row_path == leaf["path"]
        if self._n_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(lookup), join_condition)
        hot_leaves = broadcast(lookup.filter(leaf["n_docs"] > HOT_SHARE * self._n_docs))
        return rows.join(hot_leaves, join_condition).union(
            rows.join(hot_leaves, join_condition, "left_anti").join(
                lookup, join_condition
            )
        )

    def _some_copies(self, tied: DataFrame) -> DataFrame:
        """Select ``n_taken`` of the rows tied at each leaf's cutoff."""
        path = col(self._leaf)["path"]
        row_id = monotonically_increasing_id()
        rows = checkpoint(
            tied.select(struct("*"), path, row_id).toDF("row", "path", "serial")
        )
        hot_keys = find_hot_keys(rows, ["path"], _COPIES_PER_TASK)
        numbered = add_row_number_per_key(
            rows, ["path"], ["serial"], "copy", {}, hot_keys
        )
        return numbered.filter(col("copy") <= col("row")[self._leaf]["n_taken"]).select(
            "row.*"
        )


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    tokens: Column,
    budget: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 0,
    identity_cols: Sequence[str] = ("doc_id", "text"),
    epoch: str = "epoch",
) -> DataFrame:
    """Return the sampled rows of a ``Mixture``, for callers that do not need its report."""
    return Mixture(docs, levels, tokens, budget, max_epochs, seed, identity_cols).rows(
        epoch
    )


def plan_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    tokens: Column,
    budget: int | None = None,
    max_epochs: float = 2.0,
) -> DataFrame:
    """Preview the per-leaf allocation of ``mix_sources`` to find weights that cannot be met before a run.

    Each row has a leaf's ``path``, its token ``supply``, its ``target`` based on weights alone, its
    ``budget`` after shortfalls are redistributed, and the number of ``epochs`` that budget requires.
    """
    doc_sizes = docs.select(
        array(*[level.name() for level in levels]).alias("path"),
        tokens.cast("long").alias("tokens"),
    )
    supply = checkpoint(
        doc_sizes.filter(col("tokens") > 0)
        .groupBy("path")
        .agg(F.sum("tokens").alias("supply"))
    )
    return allocate_budget(supply, levels, budget, max_epochs).withColumn(
        "epochs", col("budget") / col("supply")
    )


def allocate_budget(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None,
    max_epochs: float,
) -> DataFrame:
    """Add ``target`` and ``budget`` columns to leaves that have a ``path`` of node names and a token ``supply``.

    Leaves below a node of weight 0 are dropped. With infinite ``max_epochs``, every weight is met.
    """
    if not levels or max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError(
            "mixing needs a level, a positive max_epochs and a budget that is not negative"
        )
    total_budget = (
        (leaves.agg(F.sum("supply")).first()[0] or 0) if budget is None else budget
    )
    path = col("path")
    for depth, level in enumerate(levels):
        leaves = leaves.filter(level.weight(path[depth]) > 0)

    parents = None
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy(F.slice(path, 1, depth + 1).alias("path")).agg(
            least(F.sum("supply") * float(max_epochs), lit(float(total_budget))).alias(
                "capacity"
            )
        )
        nodes = nodes.withColumns(
            {"parent": F.slice(path, 1, depth), "weight": level.weight(path[depth])}
        )
        if parents is None:
            nodes = nodes.withColumns(
                dict.fromkeys(("wanted", "shared"), lit(float(total_budget)))
            )
        else:
            nodes = nodes.join(parents.toDF("parent", "wanted", "shared"), "parent")
        parents = _allocate_among_siblings(nodes)
    return leaves.join(parents, "path").withColumns(
        {name: F.round(name).cast("long") for name in ("target", "budget")}
    )


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Allocate by weighted water-filling: each sibling gets its weight times a common rate, capped at its capacity.

    Siblings saturate in ascending order of capacity / weight. Assuming that all siblings before a node are
    saturated gives a lower bound on the rate, and the largest such bound is the actual rate.
    """
    sibling_window = Window.partitionBy("parent")
    ascending_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    descending_window = sibling_window.orderBy(
        desc(col("capacity") / col("weight")), desc("path")
    )
    remaining_budget = (
        col("shared") - F.sum("capacity").over(ascending_window) + col("capacity")
    )
    rate_bounds = nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(descending_window)
    )
    return rate_bounds.select(
        "path",
        (col("wanted") * col("weight") / F.sum("weight").over(sibling_window)).alias(
            "target"
        ),
        least("capacity", col("weight") * F.max("rate").over(sibling_window)).alias(
            "budget"
        ),
    )


def _epoch_rank(doc_hash: Column, epoch: Column, seed: int) -> Column:
    """Return a document's pseudorandom 63-bit sort key for the given epoch."""
    return shiftrightunsigned(xxhash64(lit(seed), epoch, doc_hash), 1)


def _compute_cutoffs(docs_with_leaf: DataFrame, seed: int) -> DataFrame:
    """Compute each leaf's cutoff rank, the number of tied rows to take at that rank, and its ``excess`` tokens.

    A leaf's n ranks are split into sqrt(n) buckets. Running totals identify the bucket containing the cutoff, and
    only that bucket is sorted, so no task sorts more than about sqrt(n) rows.
    """
    ranked = docs_with_leaf.withColumn(
        "rank", _epoch_rank(col("document"), col("full_epochs"), seed)
    )
    ranked = ranked.withColumn(
        "bucket", floor(col("rank") / 2.0**63 * ceil(sqrt("n_docs")))
    )
    tokens = col("tokens")
    leaf_window = Window.partitionBy("path")
    cutoff_buckets = (
        ranked.groupBy("path", "remainder", "bucket")
        .agg(F.sum(tokens).alias("tokens"))
        .withColumn(
            "missing",
            col("remainder")
            - F.sum(tokens).over(leaf_window.orderBy("bucket"))
            + tokens,
        )
        .filter(col("missing").between(1, tokens))
        .select("path", "bucket", "missing")
    )
    remaining_tokens = col("missing")
    n_tied = col("n_tied")
    n_taken = F.round(remaining_tokens / tokens * n_tied).cast("long")
    return (
        ranked.join(cutoff_buckets, ["path", "bucket"])
        .groupBy("path", "missing", "rank")
        .agg(F.sum(tokens).alias("tokens"), count("*").alias("n_tied"))
        .withColumn(
            "missing",
            remaining_tokens - F.sum(tokens).over(leaf_window.orderBy("rank")) + tokens,
        )
        .filter(remaining_tokens.between(1, tokens))
        .select(
            "path",
            "rank",
            n_tied,
            n_taken,
            F.round(tokens / n_tied * n_taken).cast("long") - remaining_tokens,
        )
        .toDF("path", "cutoff", "n_tied", "n_taken", "excess")
    )
