"""A probabilistic suffix tree over words: a language model with variable-length contexts.

Based on Ron, Singer and Tishby, "The power of amnesia" (1996). Every context that occurs more than
once is a candidate, so the tree grows with the corpus and is sharded (see ``exchange``).

A context is stored in the same shard as all longer contexts that have it as a suffix (see
``suffix_branches``). Contexts too frequent for a single shard form the *trunk*: their keys are
shipped to every task, and their next-word counts are partitioned by word. The trunk cutoff only
determines where a context is counted and does not affect the scores.

A candidate is retained if its next-word distribution diverges from that of its suffix. A token is
scored using the longest retained context that precedes it:

    P(word | context) = weight * count(context, word) / count(context)
                        + (1 - weight) * P(word | suffix of the context)
    P(word | nothing) = (count(word) + 0.5) / (tokens + 0.5 * (distinct tokens + 1))

Text is tokenized on ASCII whitespace, with A to Z lowercased and one end token appended per text.
Words and contexts are identified by 64-bit hashes.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    coalesce,
    col,
    crc32,
    explode,
    inline,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    xxhash64,
)

from annals.llm.arrays import (
    HashIndex,
    to_list_array,
    lengths_to_offsets,
    combine,
    factorize,
    find,
    run_start_mask,
    row_sums,
)
from annals.llm.blocks import BLOCK_BYTES, block_count_for_size
from annals.llm.exchange import (
    MAX_TASKS,
    SLICES_SCHEMA,
    Exchange,
    Uint16Exchange,
    pack_responses,
    unpack_responses,
    group_evenly,
    pack,
    unpack_payloads,
)
from annals.llm.suffix_branches import (
    NULL_SYMBOL,
    INTERPOLATION_WEIGHTS,
    Branches,
    BranchIndex,
    select_best_weights,
    leave_one_out_probability,
)
from annals.llm.tasks import (
    BATCH_BYTES,
    Columns,
    OutputSchema,
    columns_except,
    map_batches,
    slice_by_size,
    sanitize_text,
)
from annals.llm.token_blocks import END_TOKEN, PACKED_WRITE_OPTIONS, TokenBlocks, Tokens
from annals.session import default_setting
from annals.settings import MIB
from annals.sources.files import Folder
from annals.sources.scratch import create_scratch_folder, materialize
from annals.sources.tables import writer

ROOT = 0

# A context belongs to the trunk if its tokens would fill this fraction of a shard.
_MAX_BRANCH_FRACTION = 1 / 8
# Tokens with their contexts are many times larger than the text, so they are shuffled in up to this
# many sequential waves. Spark deletes each wave's shuffle files when it finishes.
_FITTING_WAVES, _SCORING_WAVES = 3, 8
_MIN_WAVE_BLOCKS = 4
# Maximum shards or blocks per task when each costs little more than the task startup overhead.
_GROUPS_PER_TASK = 5
# A shard builds its branches from this many bytes of slices at a time, so its sorts stay in cache.
_BRANCH_BATCH_BYTES = 2 * MIB
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
# A query is (word, trunk node); a count record is (word, trunk node, count).
_QUERY_DTYPES = np.uint64, np.uint32
_COUNT_DTYPES = *_QUERY_DTYPES, np.uint32
# A count or a probability, and the backoff weight from the branch to the trunk.
_RESPONSE_DTYPE = np.dtype([("own", np.float64), ("left", np.float64)])
_SHARD_SCHEMA = "shard int, trunk binary, branches binary, successors binary"
_INDEXED_SHARD_SCHEMA = "shard int, trunk binary, contexts binary, common binary, rare binary, retained long"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
# Two hashes that form the join key between scores and documents.
_DOCUMENT_KEY_COLUMNS = ["digest", "checksum"]
# The two parts of a saved model.
_COUNTS_FOLDER, _TREE_FILE = "counts", "tree.json"


@dataclass(frozen=True)
class Contexts:
    """The trunk nodes, root first. A node's parent is its context without the earliest word."""

    keys: np.ndarray
    parent_keys: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    def only(self, mask: np.ndarray) -> "Contexts":
        return Contexts(self.keys[mask], self.parent_keys[mask], self.counts[mask])

    def parents(self) -> np.ndarray:
        return find(self.parent_keys, self.keys)

    def ancestry(self, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Walk up the tree, yielding (input indices, current nodes) for those below the root."""
        parents = self.parents()
        indices = np.arange(len(nodes))
        while (below_root := nodes != ROOT).any():
            indices = indices[below_root]
            nodes = nodes[below_root]
            yield indices, nodes
            nodes = parents[nodes]

    def lengths(self) -> np.ndarray:
        lengths = np.zeros(len(self), np.int64)
        for indices, _ in self.ancestry(np.arange(len(self))):
            lengths[indices] += 1
        return lengths

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self), values.dtype)
        totals[ROOT] = values.sum()
        for indices, nodes in self.ancestry(np.arange(len(self))):
            np.add.at(totals, nodes, values[indices])
        return totals

    def of_word(self, symbols: np.ndarray) -> np.ndarray:
        """Return the node of each symbol's single-word context, or -1 if there is none."""
        return HashIndex(self.keys).find(combine(self.keys[[ROOT]], symbols))

    def states(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return positions of tokens that follow a non-root node, and the longest match for each.

        A word is at least as frequent as any context containing it, so a node's words are nodes too.
        """
        word_nodes = self.of_word(tokens.words)
        is_node = (word_nodes > ROOT).take(tokens.codes)
        positions = np.flatnonzero(np.roll(is_node, 1))
        states = word_nodes[tokens.codes[positions - 1]]
        node_index = HashIndex(self.keys)
        active = np.arange(len(positions))
        starts = positions - 1
        while len(active):
            extendable = np.flatnonzero(is_node.take(starts - 1, mode="wrap"))
            extendable = extendable[tokens.symbols(starts[extendable]) != END_TOKEN]
            active = active[extendable]
            starts = starts[extendable] - 1
            matched, nodes = node_index.matches(
                combine(self.keys[states[active]], tokens.symbols(starts))
            )
            active, starts = active[matched], starts[matched]
            states[active] = nodes
        return positions, states

    def shard_of(
        self, symbols: np.ndarray, nodes: np.ndarray, num_shards: int
    ) -> np.ndarray:
        """Assign counts to shards by word, salting frequent words with the preceding word."""
        branches = np.zeros(len(self), np.uint64)
        for indices, ancestors in self.ancestry(np.arange(len(self))):
            branches[indices] = ancestors
        salts = np.where(self.of_word(symbols) >= 0, branches[nodes], np.uint64(ROOT))
        return combine(salts, symbols) % np.uint64(num_shards)


@dataclass(frozen=True)
class Tree:
    """The part of a model shipped to every task. Pruned contexts have weight zero."""

    contexts: Contexts
    weights: np.ndarray
    distinct_tokens: int
    shards: int
    max_depth: int
    common_words: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.contexts.counts[ROOT])

    def root_weights(self) -> np.ndarray:
        """Return the weight of the unigram distribution in each context's distribution."""
        backoff = np.ones(len(self.contexts))
        for indices, nodes in self.contexts.ancestry(np.arange(len(backoff))):
            backoff[indices] *= 1 - self.weights[nodes]
        return backoff


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: the trunk, plus one packed row of branches and counts per ``shard``."""

    tree: Tree
    counts: DataFrame

    def retained_contexts(self) -> int:
        """Return the number of contexts that passed the divergence test."""
        retained_in_branches = self.counts.agg(F.sum("retained")).first()[0] or 0
        return int(np.count_nonzero(self.tree.weights)) + retained_in_branches

    def save(self, path: str) -> None:
        """Save the model to a new folder so that it outlives this Spark application."""
        folder = Folder(self.counts.sparkSession, path)
        writer(self.counts).parquet(folder.child(_COUNTS_FOLDER))
        # Write the tree last so that a partially saved model cannot be loaded.
        folder.create_text(
            _TREE_FILE, json.dumps(asdict(self.tree), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuffixTreeModel":
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text(_TREE_FILE))
        nodes = metadata.pop("contexts")
        keys = [np.array(nodes[name], np.uint64) for name in ("keys", "parent_keys")]
        contexts = Contexts(*keys, np.array(nodes["counts"], np.int64))
        common = np.array(metadata.pop("common_words", []), np.uint64)
        tree = Tree(
            contexts, np.array(metadata.pop("weights")), common_words=common, **metadata
        )
        counts = spark.read.parquet(folder.child(_COUNTS_FOLDER))
        # Earlier versions saved the branches without an index.
        if "branches" in counts.columns:
            indexed = map_batches(counts, _index_shards, _INDEXED_SHARD_SCHEMA)
            counts = materialize(indexed, "model", **PACKED_WRITE_OPTIONS).rows
        return cls(tree, counts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each text's log10 probability as ``score`` and its unigram score as ``base_score``.

        Also adds ``n_tokens`` and ``n_known``, the number of tokens seen in training. A null or
        empty text is just the end token. Rows are scored independently, even with null or
        duplicate ids.

        Texts are never truncated, and empty input gives an empty result. Other columns pass
        through, except that any with the same name as an output column are replaced.

        Scores are computed eagerly. ``docs`` is read twice and must not change between reads.
        """
        spark, tree = docs.sparkSession, self.tree
        score_columns = [column.split()[0] for column in _SCORES_SCHEMA.split(", ")]
        passthrough = struct(
            *columns_except(docs, ["doc_id", "text", *score_columns])
        ).alias("old")
        keyed_docs = docs.select(
            col("doc_id").cast("long"), sanitize_text(), passthrough
        ).withColumns({"digest": xxhash64("doc_id", "text"), "checksum": crc32("text")})
        tokens_folder = create_scratch_folder(spark, "tokens")
        blocks = TokenBlocks(
            keyed_docs.select("text", *_DOCUMENT_KEY_COLUMNS), tokens_folder
        )
        exchange = Uint16Exchange.to(
            spark, tree.shards, *_QUERY_DTYPES, *_path_dtypes(tree.max_depth)
        )
        query_output = OutputSchema(spark, SLICES_SCHEMA)
        score_output = OutputSchema(
            spark, f"digest long, checksum long, {_SCORES_SCHEMA}"
        )

        def build_queries(block: pa.Table) -> pa.Table:
            block_id = block["block"][0].as_py()
            entries = _build_block_entries(tree, block)
            slices = exchange.gathered(
                block_id, entries.shards, entries.fields, range(tree.shards)
            )
            return pa.table(pa.concat_batches(list(map(query_output.batch, slices))))

        def compute_scores(block: pa.Table, responses: pa.Table) -> pa.Table:
            return pa.table(score_output.batch(_score_block(tree, block, responses)))

        def score_wave(wave: range) -> DataFrame:
            num_blocks = len(wave)
            num_tasks = _light_task_count(spark, len(wave))
            groups = group_evenly(blocks.only(wave), "block", num_tasks)
            queries = groups.applyInArrow(build_queries, query_output.schema)
            respond = partial(self._answer, exchange, num_blocks)
            responses = group_evenly(
                exchange.consult(queries, num_blocks, respond, _RESPONSE_DTYPE),
                "block",
                num_tasks,
            )
            return groups.cogroup(responses).applyInArrow(
                compute_scores, score_output.schema
            )

        waves = map(score_wave, _plan_waves(blocks, blocks.count, _SCORING_WAVES))
        scores = _materialize_waves(
            create_scratch_folder(spark, "scores"), waves
        ).dropDuplicates(_DOCUMENT_KEY_COLUMNS)
        tokens_folder.remove()
        changed_error = raise_error("the documents have changed since they were scored")
        return keyed_docs.join(scores, _DOCUMENT_KEY_COLUMNS, "left").select(
            "doc_id",
            "text",
            "old.*",
            *(coalesce(name, changed_error).alias(name) for name in score_columns),
        )

    def _answer(
        self, exchange: Exchange, num_blocks: int, queries: DataFrame
    ) -> DataFrame:
        """Serve queries, replicating a small model's shards so they don't bottleneck a big corpus."""
        tree = self.tree
        num_replicas = max(round(num_blocks / self.tree.shards), 1)
        total_replicas = num_replicas * tree.shards
        first_replica = col("shard") * num_replicas
        queries = queries.withColumn(
            "copy", first_replica + pmod(F.hash("block"), lit(num_replicas))
        )
        counts = self.counts.withColumn(
            "copy", explode(sequence(first_replica, first_replica + (num_replicas - 1)))
        )
        combined = counts.unionByName(queries, allowMissingColumns=True)
        spark = combined.sparkSession
        target_tasks = max(num_blocks, _light_task_count(spark, total_replicas))
        combined = combined.repartitionById(
            min(total_replicas, target_tasks, MAX_TASKS.get(spark)), "copy"
        )
        combined = combined.sortWithinPartitions("copy", asc_nulls_first("block"))
        return map_batches(
            combined, partial(_serve_queries, tree, exchange), SLICES_SCHEMA
        )


def fit_suffix_tree(
    docs: DataFrame, max_depth: int = 5, min_count: int = 2, min_divergence: float = 5.0
) -> SuffixTreeModel:
    """Fit a model on every token in the ``text`` column. Rows are not deduplicated.

    A context's divergence from its suffix is the log-likelihood ratio, in nats, of the tokens that
    follow it. Leave-one-out counts prevent gains from chance alone. Each context gets the weight
    that maximizes the ratio, and is retained if that ratio is at least ``min_divergence``.
    A context that occurs once can only lower the likelihood, so the default ``min_count`` excludes
    no useful context. A model fitted on an empty corpus gives every token probability one.
    """
    spark = docs.sparkSession
    tokens_folder = create_scratch_folder(spark, "tokens")
    blocks = TokenBlocks(docs.select(sanitize_text()), tokens_folder)
    num_shards = block_count_for_size(spark, blocks.size)
    common = blocks.common_words()
    contexts = _find_frequent_contexts(
        blocks.rows, common, max_depth, _MAX_BRANCH_FRACTION / num_shards
    )

    output = OutputSchema(
        spark, f"{_SHARD_SCHEMA}, words long, cells array<long>, gains array<double>"
    )

    def merge_shard(slices: pa.Table) -> pa.Table:
        entry_batches = _iter_entry_batches(contexts, exchange, slices)
        symbols, nodes, counts, *_ = next(entry_batches)
        trunk, *totals = _merge_trunk_counts(
            contexts, symbols, nodes.view(np.int64), counts
        )
        branches = Branches.joined(
            Branches.grown(
                symbols, nodes, paths, contexts.counts, min_count, min_divergence
            )
            for symbols, nodes, _, *paths in entry_batches
        )
        shard = [slices["shard"][0].as_py()]
        return pa.table(output.batch([shard, trunk, *branches.packed(), *totals]))

    exchange = Uint16Exchange.to(
        spark, num_shards, *_COUNT_DTYPES, *_path_dtypes(max_depth)
    )

    def count_wave(wave: range) -> DataFrame:
        count_fn = partial(
            _count_successors, contexts, max_depth, exchange, wave, common
        )
        slices = exchange.deliver(
            map_batches(blocks.rows, count_fn, SLICES_SCHEMA), num_shards
        )
        return group_evenly(slices, "shard", len(wave)).applyInArrow(
            merge_shard, output.schema
        )

    counts_folder = create_scratch_folder(spark, "counts")
    merged = _materialize_waves(
        counts_folder,
        map(count_wave, _plan_waves(blocks, num_shards, _FITTING_WAVES)),
        **PACKED_WRITE_OPTIONS,
    )
    tokens_folder.remove()

    partial_gains = merged.select(inline(arrays_zip("cells", "gains")))
    totals = partial_gains.groupBy("cells").agg(F.sum("gains").alias("gains")).toArrow()
    gains = np.zeros((len(contexts), len(INTERPOLATION_WEIGHTS)))
    gains.flat[totals["cells"].to_numpy()] = totals["gains"].to_numpy()
    weights = select_best_weights(gains, min_divergence)
    weights[ROOT] = 0.0
    vocab_size = merged.agg(F.sum("words")).first()[0] or 0
    tree = Tree(contexts, weights, vocab_size, num_shards, max_depth, common)
    counts = _settled(tree, merged.drop("words", "cells", "gains"), min_divergence)
    with default_setting(spark, *_SHUFFLE_CLEANUP_CONF):
        model = SuffixTreeModel(
            tree, materialize(counts, "model", **PACKED_WRITE_OPTIONS).rows
        )
    counts_folder.remove()
    return model


def _plan_waves(blocks: TokenBlocks, count: int, max_waves: int) -> list[range]:
    """Split ``range(count)`` evenly into ``max_waves`` ranges, or fewer for a small table."""
    min_wave_bytes = _MIN_WAVE_BLOCKS * BLOCK_BYTES.get(blocks.spark)
    num_waves = min(max(math.ceil(blocks.size / min_wave_bytes), 1), max_waves, count)
    return [
        range(count * wave // num_waves, count * (wave + 1) // num_waves)
        for wave in range(num_waves)
    ]


def _light_task_count(spark: SparkSession, num_groups: int) -> int:
    """Return a small task count for this many blocks or shards that still uses all cores."""
    min_tasks = math.ceil(num_groups / _GROUPS_PER_TASK)
    return min(num_groups, max(min_tasks, spark.sparkContext.defaultParallelism))


def _materialize_waves(
    folder: Folder, waves: Iterable[DataFrame], **options: object
) -> DataFrame:
    """Write the waves to a folder sequentially and read back the combined result."""
    for df in waves:
        with default_setting(df.sparkSession, *_SHUFFLE_CLEANUP_CONF):
            writer(df).options(**options).mode("append").parquet(folder.child("rows"))
    return df.sparkSession.read.schema(df.schema).parquet(folder.child("rows"))


def _settled(tree: Tree, merged: DataFrame, min_divergence: float) -> DataFrame:
    """Test each branch's first context for divergence, using suffix counts from other shards."""
    spark = merged.sparkSession
    contexts = tree.contexts
    num_shards = tree.shards
    exchange = Exchange.to(spark, num_shards, *_QUERY_DTYPES)
    num_nodes = len(contexts)
    output = OutputSchema(spark, _INDEXED_SHARD_SCHEMA)
    num_tasks = _light_task_count(spark, num_shards)

    def plan_lookups(branches: Branches) -> tuple[np.ndarray, ...]:
        symbols, nodes = branches.open_pairs()
        codes, words = factorize(symbols)
        pair_indices, pairs = factorize(codes * num_nodes + nodes)
        symbols = words[pairs // num_nodes]
        nodes = pairs % num_nodes
        return (
            pair_indices,
            contexts.shard_of(symbols, nodes, num_shards),
            symbols,
            nodes,
        )

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for i, shard in enumerate(batch["shard"].to_pylist()):
                yield exchange.sliced(
                    shard, *plan_lookups(Branches.unpacked(batch[i : i + 1]))[1:]
                )

    def look_up_counts(queries: pa.Table, shard_row: pa.Table) -> pa.Table:
        symbols, nodes, offsets = unpack_payloads(queries["payload"], *_QUERY_DTYPES)
        return pack_responses(
            queries, _TrunkCounts(contexts, shard_row).of(symbols, nodes), offsets
        )

    def respond(queries: DataFrame) -> DataFrame:
        trunk_groups = group_evenly(
            merged.select(col("shard").alias("holder"), "trunk"), "holder", num_tasks
        )
        return (
            group_evenly(queries, "shard", num_tasks)
            .cogroup(trunk_groups)
            .applyInArrow(look_up_counts, SLICES_SCHEMA)
        )

    def finalize_shard(shard_row: pa.Table, responses: pa.Table) -> pa.Table:
        branches = Branches.unpacked(shard_row)
        pair_indices, target_shards, _, nodes = plan_lookups(branches)
        suffix_probs = leave_one_out_probability(
            unpack_responses(target_shards, responses, np.int64), contexts.counts[nodes]
        )
        branches = branches.settled(suffix_probs[pair_indices], min_divergence)
        passthrough = (shard_row[name].combine_chunks() for name in ("shard", "trunk"))
        return pa.table(
            output.batch([*passthrough, *branches.indexed(), [len(branches.keys)]])
        )

    queries = map_batches(merged.drop("trunk"), build_queries, SLICES_SCHEMA)
    responses = exchange.consult(queries, num_shards, respond, np.int64)
    cogrouped = group_evenly(merged, "shard", num_tasks).cogroup(
        group_evenly(responses, "block", num_tasks)
    )
    return cogrouped.applyInArrow(finalize_shard, output.schema)


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for i in range(len(batch)):
            branches = Branches.unpacked(row := batch[i : i + 1])
            yield [row["shard"], row["trunk"], *branches.indexed(), row["retained"]]


def _path_dtypes(depth: int) -> list[type]:
    return [np.uint64] * max(depth, 1)


def _find_frequent_contexts(
    blocks: DataFrame, common: np.ndarray, depth: int, share: float
) -> Contexts:
    """Return exactly the contexts that precede at least ``share`` of all tokens, with counts.

    Each block emits contexts whose local frequency is at least ``share / 2``. This undercounts by
    less than ``share / 2`` overall, so the candidates include every frequent context, and false
    positives are limited to twice the upper bound on the number of frequent contexts.
    """
    emit_candidates = partial(_emit_candidate_contexts, common, depth, share / 2)
    local_counts = map_batches(blocks, emit_candidates, "key long, parent long, n long")
    approx_counts = materialize(
        local_counts.groupBy("key", "parent").agg(F.sum("n").alias("n")), "contexts"
    ).rows
    num_tokens = approx_counts.where(col("key") == ROOT).agg(F.sum("n")).first()[0] or 0
    candidates_df = approx_counts.where(
        (col("key") != ROOT) & (col("n") >= num_tokens * share / 2)
    )
    table = candidates_df.toArrow().sort_by("key")
    keys, parents, counts = (
        np.append(ROOT, column.to_numpy()) for column in table.columns
    )
    candidates = Contexts(keys.view(np.uint64), parents.view(np.uint64), counts)

    state_counts = map_batches(
        blocks, partial(_count_states, candidates, common), "node long, n long"
    )
    totals = state_counts.groupBy("node").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(candidates), np.int64)
    counts[totals["node"].to_numpy()] = totals["n"].to_numpy()
    recounted = replace(candidates, counts=candidates.subtree_sums(counts))
    return recounted.only(recounted.counts >= num_tokens * share)


def _emit_candidate_contexts(
    common: np.ndarray, depth: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for tokens in Tokens.of_each(batches, common):
        yield [ROOT], [ROOT], [len(tokens)]
        min_count = share * len(tokens)
        is_frequent = (np.bincount(tokens.codes) >= min_count)[tokens.codes]
        starts = np.flatnonzero(is_frequent)
        parents = np.zeros(len(starts), np.uint64)
        for _ in range(depth):
            codes, keys = factorize(
                combine(parents, first_symbols := tokens.symbols(starts))
            )
            counts = np.bincount(codes)
            frequent = counts >= min_count
            parent_keys = np.empty_like(keys)
            parent_keys[codes] = parents
            yield [
                column[frequent].view(np.int64)
                for column in (keys, parent_keys, counts)
            ]
            extendable = np.flatnonzero(
                frequent[codes] & (first_symbols != END_TOKEN) & is_frequent[starts - 1]
            )
            starts = starts[extendable] - 1
            parents = keys[codes[extendable]]


def _count_states(
    contexts: Contexts, common: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(len(contexts), np.int64)
    for tokens in Tokens.of_each(batches, common):
        _, states = contexts.states(tokens)
        counts += np.bincount(states, minlength=len(counts))
        counts[ROOT] += len(tokens) - len(states)
    yield np.flatnonzero(counts), counts[counts > 0]


class _BlockEntries:
    """The records a block sends to the shards: counts when fitting, queries when scoring.

    The first entries have empty paths: the block's words at the root, then its ``distinct``
    (word, non-root trunk node) pairs. These are followed by one entry per token, whose path holds
    the words preceding its node. If a token's context does not extend beyond the trunk, its shard
    is the sentinel ``num_shards`` and the entry is not sent.
    """

    def __init__(self, contexts: Contexts, depth: int, num_shards: int, tokens: Tokens):
        self.tokens = tokens
        self._depth = depth
        self._lengths = contexts.lengths()
        self.below_root, self.states = positions, states = contexts.states(tokens)
        self.pairs, self.distinct = factorize(
            tokens.codes[positions] * len(contexts) + states
        )
        self._pair_codes, self._pair_nodes = np.divmod(self.distinct, len(contexts))

        shard_dtype = np.min_scalar_type(num_shards)
        lengths = self._lengths[states]
        word_shards = (
            combine(contexts.keys[[ROOT]], tokens.words) % np.uint64(num_shards)
        ).astype(shard_dtype)
        pair_shards = contexts.shard_of(
            tokens.words[self._pair_codes], self._pair_nodes, num_shards
        )
        # At the root, a token's branch is colocated with the counts of the preceding word.
        successor_shards = (
            word_shards if depth > 0 else np.full_like(word_shards, num_shards)
        )
        token_shards = np.roll(successor_shards.take(tokens.codes), 1)
        token_shards[positions] = num_shards
        in_branch = (lengths < depth) & (
            tokens.symbols(starts := positions - lengths) != END_TOKEN
        )
        keys = combine(
            contexts.keys[states[in_branch]], tokens.symbols(starts[in_branch] - 1)
        )
        token_shards[positions[in_branch]] = keys % np.uint64(num_shards)
        self.shards = np.concatenate(
            [word_shards, pair_shards.astype(shard_dtype), token_shards]
        )

    def fields(
        self, indices: np.ndarray, counted: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield the word, node, count (if ``counted``) and path columns of the given entries."""
        token_offset = len(self.shards) - len(self.tokens)
        width = max(self._depth, 1)
        nodes = self._nodes.take(indices)
        active = indices >= token_offset
        lengths = self._lengths.take(nodes)
        positions = indices + active
        windows = (
            self._windows[positions - lengths].view(np.uint64).reshape(-1, width + 1)
        )
        symbols = windows[:, -1].copy()
        non_root = np.flatnonzero(nodes != ROOT)
        symbols[non_root] = self._symbols[positions[non_root] + width]
        yield from (symbols, nodes)
        if counted:
            yield self._counts.take(indices, mode="clip")
        for lag in range(1, width + 1):
            yield (path_symbols := windows[:, width - lag] * active)
            active = (path_symbols > END_TOKEN) & (lengths < self._depth - lag)

    @cached_property
    def _symbols(self) -> np.ndarray:
        """The entries' words, left-padded by one path width, with an end token before the tokens."""
        words = self.tokens.words
        codes = self.tokens.codes
        prefix = [
            np.full(max(self._depth, 1), NULL_SYMBOL),
            words,
            words[self._pair_codes],
            [END_TOKEN],
        ]
        symbols = np.empty(sum(map(len, prefix)) + len(codes), np.uint64)
        np.concatenate(prefix, out=symbols[: -len(codes)])
        words.take(codes, mode="clip", out=symbols[-len(codes) :])
        return symbols

    @cached_property
    def _windows(self) -> np.ndarray:
        """Each path and its next word viewed as one element, so a single read fetches both."""
        windows = sliding_window_view(self._symbols, max(self._depth, 1) + 1)
        return windows.view(f"V{windows[0].nbytes}")[:, 0]

    @cached_property
    def _nodes(self) -> np.ndarray:
        nodes = np.full(len(self.shards), ROOT, np.min_scalar_type(len(self._lengths)))
        nodes[len(self.tokens.words) : -len(self.tokens)] = self._pair_nodes
        nodes[-len(self.tokens) :][self.below_root] = self.states
        return nodes

    @cached_property
    def _counts(self) -> np.ndarray:
        """Word counts and pair counts, followed by a single 1 shared by all token entries."""
        counts = [np.bincount(self.tokens.codes), np.bincount(self.pairs), [1]]
        return np.concatenate(counts).view(np.uint64)


def _count_successors(
    contexts: Contexts,
    depth: int,
    exchange: Uint16Exchange,
    wave: range,
    common: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    # No response is sent back, so the block id is only used to balance load across relays.
    rng = Random(TaskContext.get().partitionId())
    for tokens in Tokens.of_each(batches, common):
        entries = _BlockEntries(contexts, depth, exchange.shards, tokens)
        get_fields = partial(entries.fields, counted=True)
        block_id = rng.randrange(exchange.shards)
        yield from exchange.gathered(block_id, entries.shards, get_fields, wave)


def _iter_entry_batches(
    contexts: Contexts, exchange: Uint16Exchange, slices: pa.Table
) -> Iterator[np.ndarray]:
    """Batch a shard's entry fields: trunk entries first, then the rest bucketed by branch."""
    sizes = pc.binary_length(slices["payload"]).to_numpy()
    num_branch_buckets = math.ceil(sizes.sum() / _BRANCH_BATCH_BYTES)
    buckets = [[] for _ in range(num_branch_buckets + 1)]
    for chunk in slice_by_size(sizes, BATCH_BYTES):
        _, nodes, _, keys, *_ = fields = exchange.numbers(slices[chunk])
        in_branch = keys != NULL_SYMBOL
        keys[:] = combine(contexts.keys[nodes.view(np.int64)], keys)
        bucket_ids = ((keys >> 32) * num_branch_buckets >> 32).astype(
            np.min_scalar_type(num_branch_buckets)
        )
        bucket_ids = (bucket_ids + 1) * in_branch
        offsets = lengths_to_offsets(
            np.bincount(bucket_ids, minlength=len(buckets))
        ).tolist()
        fields = fields.take(np.argsort(bucket_ids, kind="stable"), axis=1)
        for bucket, (start, end) in zip(buckets, pairwise(offsets)):
            bucket.append(fields[:, start:end])
    return (np.concatenate(bucket, axis=1) for bucket in buckets)


def _merge_trunk_counts(
    contexts: Contexts,
    symbols: np.ndarray,
    states: np.ndarray,
    partial_counts: np.ndarray,
) -> Columns:
    """Aggregate one shard's trunk counts and compute its contribution to each node's divergence."""
    num_nodes = len(contexts)
    codes, words = factorize(symbols)
    steps = [(np.flatnonzero(states == ROOT), ROOT), *contexts.ancestry(states)]
    entries = np.concatenate(
        [codes[indices] * num_nodes + nodes for indices, nodes in steps]
    )
    pairs, pair_indices = np.unique(entries, return_inverse=True)
    counts = np.bincount(
        pair_indices, np.concatenate([partial_counts[indices] for indices, _ in steps])
    )
    symbols = words[pairs // num_nodes]
    nodes = pairs % num_nodes
    payload = pack(symbols, nodes.astype(np.uint32), counts.astype(np.int64))

    parents = contexts.parents()[nodes]
    word_nodes = contexts.of_word(symbols)
    parent_counts = counts[np.searchsorted(pairs, pairs - nodes + parents)]
    # A frequent word's total count is stored in another shard, but is also available in the tree.
    use_tree_count = (parents == ROOT) & (word_nodes >= 0)
    parent_counts = np.where(use_tree_count, contexts.counts[word_nodes], parent_counts)
    leave_one_out_totals = np.maximum(contexts.counts - 1, 1)
    ratios = (
        (counts - 1)
        / leave_one_out_totals[nodes]
        * leave_one_out_totals[parents]
        / np.maximum(parent_counts - 1, 1)
    )
    gains = np.stack(
        [
            np.bincount(nodes, counts * np.log1p(weight * (ratios - 1)), num_nodes)
            for weight in INTERPOLATION_WEIGHTS
        ],
        axis=1,
    )
    cells = np.flatnonzero(gains)
    offsets = lengths_to_offsets([len(cells)])
    return [
        [payload],
        [np.count_nonzero(nodes == ROOT)],
        to_list_array(cells, offsets),
        to_list_array(gains.flat[cells], offsets),
    ]


class _TrunkCounts:
    """Lookup table of one shard's next-word counts, keyed by (trunk node, word)."""

    def __init__(self, contexts: Contexts, shard_row: pa.Table):
        symbols, nodes, counts, _ = unpack_payloads(
            shard_row["trunk"], np.uint64, np.uint32, np.int64
        )
        self._keys = contexts.keys
        self._counts = np.append(counts, 0)
        self._pairs = HashIndex(combine(self._keys[nodes], symbols))

    def of(self, symbols: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return self._counts[self._pairs.find(combine(self._keys[nodes], symbols))]


def _build_block_entries(tree: Tree, block: pa.Table) -> _BlockEntries:
    tokens = Tokens.unpacked(block, tree.common_words)
    return _BlockEntries(tree.contexts, tree.max_depth, tree.shards, tokens)


def _serve_queries(
    tree: Tree, exchange: Exchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Respond to the queries that follow each shard's model row, one batch at a time.

    A context that was rare in training may be frequent in other texts, so the queries for one
    shard may not all fit in memory.
    """
    current_replica = None
    for batch in batches:
        replica_ids = batch["copy"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(replica_ids)), len(batch)]
        ):
            rows = pa.table(batch[start:end])
            shard_row = rows[: rows["block"].null_count]
            queries = rows[rows["block"].null_count :]
            if replica_ids[start] != current_replica:
                current_replica = replica_ids[start]
                branches = BranchIndex(shard_row)
                trunk = _TrunkCounts(tree.contexts, shard_row)
            if len(queries):
                *fields, offsets = exchange.entries(queries)
                responses = pack_responses(
                    queries, _compute_responses(tree, trunk, branches, fields), offsets
                )
                yield [column.combine_chunks() for column in responses.columns]


def _compute_responses(
    tree: Tree, trunk: _TrunkCounts, branches: BranchIndex, fields: Columns
) -> np.ndarray:
    """Return the word count for root queries, otherwise the trunk or branch probability term."""
    contexts, (symbols, states, *paths) = tree.contexts, fields
    responses = np.empty(len(states), _RESPONSE_DTYPE)
    in_trunk = np.flatnonzero(paths[0] == NULL_SYMBOL)
    paths[0] = combine(contexts.keys.take(states), paths[0])
    responses["own"], responses["left"] = branches.predict(symbols, paths)

    symbols = symbols[in_trunk]
    states = states[in_trunk].astype(np.int64)
    values = np.zeros(len(states))
    backoff = np.ones(len(states))
    at_root = states == ROOT
    values[at_root] = trunk.of(symbols[at_root], states[at_root])
    for indices, nodes in contexts.ancestry(states):
        probs = trunk.of(symbols[indices], nodes) / contexts.counts[nodes]
        values[indices] += backoff[indices] * tree.weights[nodes] * probs
        backoff[indices] *= 1 - tree.weights[nodes]
    responses["own"][in_trunk] = values
    return responses


def _score_block(tree: Tree, block: pa.Table, slices: pa.Table) -> Columns:
    entries = _build_block_entries(tree, block)
    codes = entries.tokens.codes
    offsets = entries.tokens.bounds
    is_queried = entries.shards < tree.shards
    responses = unpack_responses(entries.shards[is_queried], slices, _RESPONSE_DTYPE)
    split_points = np.cumsum([len(entries.tokens.words), len(entries.distinct)])
    counts, trunk_probs, branch_probs = np.split(responses["own"], split_points)

    unigram_probs = (counts + 0.5) / (
        tree.train_tokens + 0.5 * (tree.distinct_tokens + 1)
    )
    probs = unigram_probs[codes]
    positions = entries.below_root
    in_branch = is_queried[split_points[-1] :]
    probs[positions] = (
        probs[positions] * tree.root_weights()[entries.states]
        + trunk_probs[entries.pairs]
    )
    probs[in_branch] = (
        branch_probs + responses["left"][split_points[-1] :] * probs[in_branch]
    )
    token_metrics = (counts > 0)[codes], np.log10(unigram_probs)[codes], np.log10(probs)
    doc_keys = (
        block[name].combine_chunks().flatten() for name in _DOCUMENT_KEY_COLUMNS
    )
    return [
        *doc_keys,
        np.diff(offsets),
        *(row_sums(values, offsets) for values in token_metrics),
    ]
