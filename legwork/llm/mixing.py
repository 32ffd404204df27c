"""Mix sources in given proportions and shard the result using a multivariate hypergeometric splitting tree.

Each source is a stream of documents, reshuffled every epoch and truncated at the source's target. The stream is
divided into blocks of equal word count, which gives the source an exact block quota. A binary tree over the
shards splits those quotas: each node samples its left child's blocks from its own without replacement. Using only
counts, this gives the shards the same quotas as a global shuffle of all blocks would. Each shard then takes a
disjoint range of every source's permuted blocks and shuffles their documents.

Only built-in functions are used and all randomness is hash-based, so reruns and task retries are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    ln,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from legwork.llm.corpus import (
    doc_id,
    truncate_to_words,
    seeded_fraction,
    unpack_row,
    pack_row,
    text_or_empty,
    word_count,
)
from legwork.llm.offsets import with_offsets
from legwork.scaling.joins import join_group_values
from legwork.scaling.limits import get_shuffle_partitions
from legwork.scaling.scratch import materialize

DOCUMENT_KEY = ["doc_id", "source"]

# Number of tree levels a task expands before the nodes are repartitioned.
LEVELS_PER_STAGE = 8

# Each shard's block range for a source is exploded in runs of this size, which are spread across all tasks.
BLOCKS_PER_RUN = 1 << 16

# Hypergeometric sampling considers values within this many standard deviations of the mean. The remaining tail
# probability is far below double precision.
DEVIATIONS = 12


@dataclass(frozen=True)
class Recipe:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_epochs`` epochs per source.

    With ``whole_documents``, a source misses its target by at most half a document. Otherwise its last document is
    truncated to meet the target word count exactly.
    """

    share: float = 1.0
    max_epochs: int = 1
    shards: int = 16
    block_words: int = 4096
    whole_documents: bool = True
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or min(self.max_epochs, self.shards, self.block_words) < 1:
            raise ValueError(
                f"share must not be negative, and epochs, shards and block size must be positive: {self}"
            )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix, stored as narrow DataFrames.

    ``sizes`` has each document's ``size`` in words, and ``targets`` each source's ``source_size`` and ``target``.
    ``draws`` has one row for each time a document is sampled, with the number of ``words`` sampled, the ``epoch``,
    the ``shard`` and the ``shuffle_key`` within that shard.
    """

    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame

    def words_taken(self) -> DataFrame:
        """Return each document with its source's size and target, and the words ``taken`` across all epochs."""
        sampled_words = self.draws.groupBy(*DOCUMENT_KEY).agg(
            F.sum("words").alias("taken")
        )
        return join_group_values(
            join_group_values(self.sizes, self.targets, ["source"]),
            sampled_words,
            DOCUMENT_KEY,
        ).fillna({"taken": 0})


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def plan_mix(docs: DataFrame, weight: Column, config: Recipe = Recipe()) -> MixPlan:
    """Plan how many times each document is sampled and which shards it is assigned to.

    ``weight`` is evaluated on one row per source, with the columns ``source`` and ``source_size``. Sources with a
    null or non-positive weight are excluded. The list of sources, unlike their documents, is processed in single
    tasks, which scales to roughly ten thousand sources.

    A null source is treated as a regular source, and a null text has zero words. Rows with the same id and source
    (compared null-safely) count as one document, and their sizes are summed.
    """
    word_counts = docs.select(
        doc_id(), "source", word_count(text_or_empty()).alias("size")
    )
    sizes = materialize(
        word_counts.groupBy(*DOCUMENT_KEY).agg(F.sum("size").alias("size"))
    )
    targets = materialize(_compute_source_targets(sizes, weight, config))
    quota = (floor(col("target") / config.block_words) + 1).alias("blocks")
    ranges = split_quotas(
        targets.where("target > 0").select("source", quota), config.shards, config.seed
    )
    draws = join_group_values(
        _expand_epochs(sizes, targets, config),
        _assign_blocks_to_shards(ranges, config.seed),
        ["source", "block"],
    )
    shuffle_key = seeded_fraction(config.seed, "shard", "epoch", *DOCUMENT_KEY).alias(
        "shuffle_key"
    )
    return MixPlan(
        sizes,
        targets,
        materialize(
            draws.select(*DOCUMENT_KEY, "size", "words", "epoch", "shard", shuffle_key)
        ),
    )


def mix_documents(
    docs: DataFrame, weight: Column, config: Recipe = Recipe()
) -> DataFrame:
    """Return the rows sampled by :func:`plan_mix` in training order, once per draw, with ``epoch`` and ``shard``.

    If a multi-row document is truncated, each of its rows keeps the same fraction of its words.
    """
    keep_fraction = when(col("words") < col("size"), col("words") / col("size"))
    draws = (
        plan_mix(docs, weight, config)
        .draws.withColumn("kept_share", keep_fraction)
        .drop("words", "size")
    )
    sampled = join_group_values(
        docs.select(pack_row(), doc_id(), "source"), draws, DOCUMENT_KEY
    ).where("shard IS NOT NULL")
    text = col("row.text")
    truncated_text = truncate_to_words(
        text, F.round(word_count(text) * col("kept_share")).cast("int")
    )
    return unpack_row(
        sampled.orderBy("shard", "shuffle_key"),
        text=when(isnull("kept_share"), text).otherwise(truncated_text),
        epoch=col("epoch"),
        shard=col("shard"),
    )


def _compute_source_targets(
    sizes: DataFrame, weight: Column, config: Recipe
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources reach their caps in order of cap / weight. For each source, capping all earlier ones and allocating the
    remainder to the rest gives a candidate level in words per unit weight. The final level is the largest candidate.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
    )
    sources = sources.withColumn(
        "weight", when(col("weight") > 0, col("weight").cast("double"))
    )
    sources = sources.withColumn(
        "cap", expr(f"if(weight IS NULL, 0, source_size * {config.max_epochs})")
    )
    cap_window = Window.orderBy(col("cap") / col("weight"), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * config.share - (
        F.sum("cap").over(cap_window) - col("cap")
    )
    level = remaining_words / F.sum("weight").over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    target = least(
        col("cap").cast("double"), F.max("level").over(full_window) * col("weight")
    )
    return sources.withColumn("level", level).select(
        "source", "source_size", target.alias("target")
    )


def _expand_epochs(sizes: DataFrame, targets: DataFrame, config: Recipe) -> DataFrame:
    """Return one row per document and ``epoch`` within the source's target, with its ``words`` and ``block``."""
    epochs = explode(sequence(lit(0), lit(config.max_epochs - 1)))
    candidates = (
        join_group_values(sizes, targets, ["source"])
        .withColumn("epoch", epochs)
        .where("epoch * source_size < target")
    )
    candidates = candidates.withColumn(
        "lot", seeded_fraction(config.seed, "epoch", "doc_id")
    )
    doc_offsets = with_offsets(
        candidates, ["source", "epoch"], ["lot", "doc_id"], col("size")
    )
    start = expr("epoch * source_size + offset")
    size = col("size")
    if config.whole_documents:
        sampled = doc_offsets.where(start + size / 2 <= col("target")).withColumn(
            "words", size
        )
    else:
        sampled = doc_offsets.where(start < col("target")).withColumn(
            "words", least(size, ceil("target") - start)
        )
    return sampled.withColumn("block", floor(start / config.block_words))


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split each ``source``'s ``blocks`` across shards so that shard totals differ by at most one.

    Returns one range per ``shard`` and source, with start index ``first`` and length ``blocks``. A source's ranges
    are disjoint and cover its quota.
    """
    full_range = struct(
        "source",
        lit(0).cast("long").alias("first"),
        col("blocks").cast("long").alias("blocks"),
    )
    root = quotas.where("blocks > 0").agg(
        sort_array(collect_list(full_range)), F.sum("blocks"), lit(0), lit(n_shards)
    )
    nodes = root.toDF("ranges", "total", "shard", "end_shard")
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _bisect_nodes(nodes, seed)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(nodes.sparkSession), "shard"
            )
    return nodes.select("shard", inline("ranges"))


def _bisect_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Replace each node with its two children. Single-shard nodes are unchanged."""
    nodes = nodes.withColumn("middle", expr("int((shard + end_shard + 1) div 2)"))
    nodes = nodes.withColumn(
        "room", expr("(middle - shard) * total div (end_shard - shard)")
    )
    nodes = nodes.withColumn("key", xxhash64(lit(seed), "shard", "end_shard"))
    left_counts = multivariate_hypergeometric(
        col("ranges.blocks"), col("total"), col("room"), col("key")
    )

    def make_range(parent: Column, first: Column, n_blocks: Column) -> Column:
        return struct(
            parent["source"].alias("source"),
            first.alias("first"),
            n_blocks.alias("blocks"),
        )

    def make_child(
        ranges: Column, total: Column, start_col: str, end_col: str
    ) -> Column:
        non_empty_ranges = F.filter(
            ranges, lambda block_range: block_range["blocks"] > 0
        )
        bounds = col(start_col).alias("shard"), col(end_col).alias("end_shard")
        return struct(non_empty_ranges.alias("ranges"), total.alias("total"), *bounds)

    left = zip_with(
        "ranges", "drawn", lambda parent, n: make_range(parent, parent["first"], n)
    )
    right = zip_with(
        "ranges",
        "drawn",
        lambda parent, n: make_range(parent, parent["first"] + n, parent["blocks"] - n),
    )
    children = array(
        make_child(left, col("room"), "shard", "middle"),
        make_child(right, col("total") - col("room"), "middle", "end_shard"),
    )
    return (
        nodes.withColumn("drawn", left_counts)
        .select(inline(children))
        .where("shard < end_shard")
    )


def multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample ``draws`` items without replacement and return the count per category.

    ``total`` is the sum of ``counts``. Each category is one hypergeometric sample, conditioned on the earlier ones.
    """

    def make_state(
        sampled_counts: Column, remaining_items: Column, remaining_draws: Column
    ) -> Column:
        return struct(
            sampled_counts.alias("drawn"),
            remaining_items.alias("left"),
            remaining_draws.alias("to_draw"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        sample = _hypergeometric(
            acc["left"], count, acc["to_draw"], xxhash64(key, F.size(acc["drawn"]))
        )
        # Bind the sample to a lambda variable so it is evaluated once despite being used twice.
        next_state = transform(
            array(sample),
            lambda n: make_state(
                array_append(acc["drawn"], n), acc["left"] - count, acc["to_draw"] - n
            ),
        )
        return next_state[0]

    return aggregate(
        counts, make_state(array().cast("array<long>"), total, draws), sample_category
    )["drawn"]


def _hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes among the draws using the Gumbel-max trick."""
    mean = draws * (successes / total)
    margin = DEVIATIONS * (sqrt(mean) + 1)
    lower_bound = greatest(lit(0), draws + successes - total, floor(mean - margin))
    values = sequence(lower_bound, least(draws, successes, ceil(mean + margin)))

    def make_state(log_mass: Column, best: Column) -> Column:
        return struct(log_mass.alias("log_mass"), best.alias("best"))

    def make_candidate(score: Column, value: Column) -> Column:
        return struct(score.alias("score"), value.alias("value"))

    def update_state(acc: Column, n: Column) -> Column:
        noise = -ln(-ln(seeded_fraction(0, key, n)))
        pmf_ratio = (
            (successes - n)
            / (n + 1)
            * (draws - n)
            / (total - successes - draws + n + 1)
        )
        best = greatest(acc["best"], make_candidate(acc["log_mass"] + noise, n))
        return make_state(acc["log_mass"] + ln(pmf_ratio), best)

    return aggregate(
        values,
        make_state(lit(0.0), make_candidate(lit(float("-inf")), lower_bound)),
        update_state,
    )["best"]["value"]


def _assign_blocks_to_shards(ranges: DataFrame, seed: int) -> DataFrame:
    """Map each ``block`` to a ``shard``. The ranges index into a seeded permutation of their source's blocks."""
    last = col("first") + col("blocks") - 1
    runs = materialize(ranges).withColumn(
        "run", explode(sequence("first", last, lit(BLOCKS_PER_RUN)))
    )
    repartitioned = runs.repartition(
        get_shuffle_partitions(ranges.sparkSession), "source", "run"
    )
    run_indices = sequence("run", least(col("run") + BLOCKS_PER_RUN - 1, last))
    block_indices = repartitioned.select(
        "shard", "source", explode(run_indices).alias("ticket")
    )
    shuffled = block_indices.withColumn(
        "lot", seeded_fraction(seed, "source", "ticket")
    )
    ranked = with_offsets(shuffled, ["source"], ["lot", "ticket"], lit(1))
    return ranked.selectExpr("source", "offset AS block", "shard")
