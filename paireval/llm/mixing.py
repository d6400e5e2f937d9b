"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents, repeated up to the maximum number of epochs. A
document's virtual finish time is the cumulative word count of its queue through that document,
divided by the source's share of the mix. All queues are range-sorted by finish time into a single
stream, which is truncated at the word budget. Every prefix of the stream preserves the proportions.

The document that crosses a source's target is split into two chunks at the target. Otherwise a
long document would finish too late, and its source would lose the rest of its allocation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.functions.literals import array_literal, literal, map_lookup
from paireval.llm.frames import settle, with_running_totals
from paireval.llm.texts import first_words, word_count
from paireval.operators.basics import aggregate, with_columns, project
from paireval.operators.joins import lookup_join

Weights = Mapping[str | None, float] | Sequence[float]

_SOURCE_ORDER = ("source IS NULL", "source")
# Wrap the source in an array to make the join key null-safe.
_QUEUE_KEY = "array(source)"


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``sources`` has source, source_size, weight and target. ``stream`` has one row per selection of
    a document or chunk: doc_id, source, epoch (zero-based), size, n_words (in the chunk), repeats
    (identical input rows), finish_time and first_word (word offset in the mix). ``sizes`` has the
    doc_id, source and size of each input row.
    """

    sources: DataFrame
    stream: DataFrame
    sizes: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (words) and source for each input row."""
        taken_df = self._taken().drop("size")
        usage_df = project(
            self.sizes.join(taken_df, "entry", "left"), "*", queue=_QUEUE_KEY
        )
        targets_df = project(self.sources, ["source_size", "target"], queue=_QUEUE_KEY)
        return project(
            lookup_join(usage_df, targets_df, ["queue"], spread_by="entry"),
            [
                "doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "source",
            ],
        )

    def take_from(self, documents: DataFrame) -> DataFrame:
        """Return the selected documents with all their columns, once per occurrence in the mix.

        A partially selected text is truncated after its last selected word, and n_chars is updated.
        """
        df = project(documents, entry=_document_key_expr(self.seed), given="struct(*)")
        df = df.join(self._taken(), "entry")
        df = project(df, "*", owed="explode(sequence(taken, 1, -size))")
        prefix_expr = first_words("given.text", "owed")
        df = project(df, "given", text=f"IF(owed < size, {prefix_expr}, NULL)")
        record = F.col("given").withField("text", F.coalesce("text", "given.text"))
        if "n_chars" in documents.columns:
            n_chars = F.length("text").cast(documents.schema["n_chars"].dataType)
            record = record.withField("n_chars", F.coalesce(n_chars, "given.n_chars"))
        return df.select(record.alias("given")).select("given.*")

    def _taken(self) -> DataFrame:
        return aggregate(self.stream, ["entry"], size="max(size)", taken="sum(n_words)")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Mix documents so that each ``source`` contributes words in proportion to its weight.

    ``weights`` maps source names to weights; unlisted sources get 0. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. The budget is ``budget_share`` of
    the total word count. A source's target is capped at ``max_epochs`` times its size, and the
    excess is redistributed to the others by weight. Every source gets its target, rounded down,
    with at most one truncated document; the few remaining words go to the next chunks in the
    stream. The result is deterministic.

    Null is treated as a separate source. Null texts and texts with no words are never selected; a
    text longer than its source's target is truncated at that target. Ties in finish time are broken
    by source. Duplicate rows (same doc_id, source and text) all count, and are selected and
    truncated identically; doc_id may be null. Other columns are ignored, and empty input produces
    an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "A mix needs a budget that is not negative, and at least one epoch"
        )
    weight_expr = _source_weight_expr(weights)
    sizes = settle(
        project(documents, entry=_document_key_expr(seed), size=word_count("text"))
    )
    sizes = sizes.select("entry", "entry.doc_id", "entry.source", "size")

    sources = aggregate(sizes, ["source"], source_size="sum(size)")
    sources = with_running_totals(
        sources, _SOURCE_ORDER, rank="1L", source_start="source_size"
    )
    sources = settle(project(sources, "*", weight=weight_expr))
    budget = float(
        budget_share * (sources.selectExpr("sum(source_size)").first()[0] or 0)
    )
    capacity_expr = f"double({max_epochs} * source_size)"
    words_per_weight = _solve_words_per_weight(sources, capacity_expr, budget)
    sources = project(
        sources,
        "*",
        target=f"least({capacity_expr}, weight * {literal(words_per_weight)})",
    )

    entries = aggregate(sizes.where("size > 0"), sizes.columns, repeats="count(*)")
    shuffle_order = [*_SOURCE_ORDER, "entry.draw", "doc_id"]
    entries = with_running_totals(entries, shuffle_order, ahead="size * repeats")
    active_sources = project(sources.where("target > 0"), "*", queue=_QUEUE_KEY).drop(
        "source"
    )
    queues = lookup_join(
        project(entries, "*", queue=_QUEUE_KEY),
        active_sources,
        ["queue"],
        spread_by="entry",
    )
    queues = project(queues, "*", epoch=f"explode(sequence(0, {max_epochs - 1}))")
    chunks = _split_at_targets(
        project(queues, "*", before="epoch * source_size + ahead - source_start")
    )
    finish_time_expr = f"queued / target * {literal(budget)}"
    chunk_columns = ["entry", "doc_id", "source", "epoch", "size", "n_words", "repeats"]
    chunks = project(
        chunks,
        [*chunk_columns, "rank", "queued", "target"],
        finish_time=finish_time_expr,
    )
    stream_order = ["finish_time", "rank", "queued"]
    stream = with_running_totals(chunks, stream_order, first_word="n_words * repeats")
    excess_expr = f"greatest(n_words - ({int(budget)}L - first_word) div repeats, 0)"
    stream = with_columns(
        stream,
        n_words=f"n_words - {excess_expr}",
        queued=f"queued - {excess_expr} * repeats",
    )
    stream = project(
        stream.where("n_words > 0"),
        [*chunk_columns, "first_word"],
        finish_time=finish_time_expr,
    )
    return MixResult(sources.drop("rank", "source_start"), stream, sizes, seed)


def _split_at_targets(queues: DataFrame) -> DataFrame:
    """Split documents at source targets, adding ``n_words`` and the running total ``queued``."""
    split_expr = "greatest(least((floor(target) - before) div repeats, size), 0)"
    stack_expr = "stack(2, cut, cut, size - cut, size) AS (n_words, stop)"
    chunks = project(project(queues, "*", cut=split_expr), ["*", stack_expr]).where(
        "n_words > 0"
    )
    return project(chunks, "*", queued="before + stop * repeats")


def _document_key_expr(seed: int) -> str:
    """Build the SQL expression for a document's key; ``draw`` also sets the shuffle order."""
    hash_expr = f"xxhash64({seed}, bigint(doc_id), string(text))"
    return f"struct(string(source) AS source, {hash_expr} AS draw, bigint(doc_id) AS doc_id)"


def _source_weight_expr(weights: Weights) -> str:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("A mix needs weights, and none may be negative")
    if not isinstance(weights, Mapping):
        return f"{array_literal(map(float, values))}[int(rank % {len(values)})]"
    weight_by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    default_expr = f"IF(source IS NULL, {literal(float(weights.get(None, 0)))}, 0)"
    return (
        f"coalesce({map_lookup('source', weight_by_source, 'DOUBLE')}, {default_expr})"
    )


def _solve_words_per_weight(
    sources: DataFrame, capacity_expr: str, budget: float
) -> float:
    """Find by water-filling the words per unit weight at which capped sources meet the budget."""
    level = 0.0
    while True:
        is_capped = f"{capacity_expr} <= weight * {literal(level)}"
        agg_exprs = (
            f"sum(IF({is_capped}, {capacity_expr}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        )
        capped_words, uncapped_weight = sources.selectExpr(*agg_exprs).first()
        next_level = (
            (budget - capped_words) / uncapped_weight if uncapped_weight else level
        )
        if next_level <= level * (1 + 1e-12):
            return level
        level = next_level
