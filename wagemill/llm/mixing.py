"""Mixing sources to target weights, in an order that keeps to those weights from its first blocks on.

Each source's documents are shuffled, laid end to end as often as its target needs, and cut into blocks of equally
many tokens. Slot i of the mix gets the i-th van der Corput point, and goes to the source in whose share of the
cumulative weights that point falls. The n-th slot of a source receives its n-th block.

Tokens are words. Everything here is built from SQL functions, and no source is ever ranked in one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from wagemill.llm.cluster import materialize
from wagemill.llm.documents import DOCUMENT_KEY, WORD_PATTERN, Documents, quoted_col
from wagemill.operators.joins import lookup_join
from wagemill.operators.ordering import RangePartitionedTable, with_rank

WeightFn = Callable[[DataFrame], DataFrame]

_WORD_WITH_SPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Weigh sources by name; ``None`` names the null source."""

    def weigh(sources: DataFrame) -> DataFrame:
        weight = lit(float(default))
        if listed := [
            lit(value)
            for name, w in weights.items()
            if name is not None
            for value in (name, float(w))
        ]:
            weight = coalesce(try_element_at(create_map(*listed), "source"), weight)
        of_null = float(weights.get(None, default))
        return sources.withColumn(
            "weight", when(col("source").isNull(), of_null).otherwise(weight)
        )

    return weigh


def cyclic_weights(cycle: Sequence[float]) -> WeightFn:
    """Deal the weights in turn to the sources in code-point order, the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ranked = with_rank(sources, [col("source").asc_nulls_last()])
        turn = ((col("rank_no") - 1) % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", array(*[lit(float(w)) for w in cycle])[turn]
        ).drop("rank_no")

    return weigh


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``budget`` times the tokens of the corpus, and takes no source more than ``max_epochs`` times."""

    budget: float = 1.0
    max_epochs: float = 2.0
    block_tokens: int = 2048
    seed: int = 42

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 0 or self.block_tokens < 1:
            raise ValueError(f"settings out of range: {self}")


class MixPlan:
    """The plan of a mix. ``weights`` adds a ``weight`` to a table that has one row per ``source``.

    Sources share the budget by weight. What one cannot supply within ``max_epochs`` is shared among the others in
    the same way. Each then gives its target to the token: only its last document is cut, and only its last block
    is short. The same rows and seed give the same mix, however they are partitioned.

    Null is a source like any other. Null and empty texts, and sources without a positive weight, give nothing.
    A very long text runs over many blocks. Rows with null or repeated ids each count. An empty table gives an empty
    mix. Other columns are not read.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: WeightFn,
        settings: MixSettings = MixSettings(),
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self._corpus = corpus = Documents(docs, id_column, text_column)
        self._settings = settings
        self._rows = materialize(
            docs.select(
                *corpus.key,
                corpus.id.alias("doc_id"),
                quoted_col(source_column).cast("string").alias("source"),
                regexp_count(corpus.text, lit(WORD_PATTERN))
                .cast("bigint")
                .alias("size"),
                monotonically_increasing_id().alias("row_no"),
            )
        )
        sizes = materialize(
            self._rows.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        self.sources = materialize(
            self._with_blocks(self._with_targets(weights(sizes)))
        )

    def usage(self) -> DataFrame:
        """For every row: ``doc_id``, ``source``, ``size``, ``source_size``, its source's ``target``, and ``taken``."""
        taken = (
            self._placed_pieces()
            .groupBy("row_no")
            .agg(F.sum("n_tokens").alias("taken"))
        )
        rows = (
            self._rows_with_sources().join(taken, "row_no", "left").fillna({"taken": 0})
        )
        return rows.select("doc_id", "source", "size", "source_size", "target", "taken")

    def texts(self) -> DataFrame:
        """The mix itself, one row per part of a document in a block. It is read by ``slot``, then ``position``."""
        fields = struct(
            "slot", "position", "doc_id", "source", "epoch", "first_token", "n_tokens"
        )
        pieces = (
            self._placed_pieces()
            .groupBy(*DOCUMENT_KEY, "row_no")
            .agg(collect_list(fields).alias("pieces"))
        )
        # As a generated column, a text is split once and not for each of its pieces.
        tokens = explode(
            array(regexp_extract_all("text", lit(_WORD_WITH_SPACE_PATTERN), 0))
        ).alias("tokens")
        texts = (
            self._corpus.keyed()
            .dropDuplicates(DOCUMENT_KEY)
            .join(pieces, DOCUMENT_KEY)
            .select("pieces", tokens)
        )

        def with_text(piece: Column) -> Column:
            part = F.slice(
                "tokens",
                piece["first_token"].cast("int") + 1,
                piece["n_tokens"].cast("int"),
            )
            return piece.withField("text", array_join(part, ""))

        return texts.select(inline(transform("pieces", with_text)))

    def schedule(self) -> DataFrame:
        """Each ``slot`` with its ``source_no`` and the ``block`` of that source.

        The first 2 ** m points, times 2 ** m, are the whole numbers below it. So with weights counted in blocks,
        every source gets exactly its blocks. Slots whose point lies beyond all weights stay unused.
        """
        active = self.sources.filter(col("n_blocks") > 0)
        n_blocks, n_sources = active.agg(
            coalesce(F.sum("n_blocks"), lit(0)), count("*")
        ).first()
        n_bits = max(n_blocks - 1, 1).bit_length()
        mirrored = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("bigint")
        slots = active.sparkSession.range(2**n_bits).select(
            col("id").alias("slot"), mirrored.alias("point")
        )
        # Points find their source by an equi-join on cells as wide as the mean share.
        width = max(n_blocks // max(n_sources, 1), 1)
        first = col("blocks_upto") - col("n_blocks")
        last = col("blocks_upto") - 1
        cells = explode(
            sequence(_integer_divide(first, width), _integer_divide(last, width))
        ).alias("cell")
        shares = active.select("source_no", "n_blocks", "blocks_upto", cells)
        slots = lookup_join(
            slots.withColumn("cell", _integer_divide(col("point"), width)),
            shares,
            ["cell"],
            ["slot"],
        )
        slots = slots.filter(col("point").between(first, last)).select(
            "slot", "source_no"
        )
        ranked = with_rank(slots, ["slot"], ["source_no"])
        return ranked.select("slot", "source_no", (col("rank_no") - 1).alias("block"))

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """A target is ``level * weight`` or the source's cap, whichever is less.

        Sources reach their caps in the order of cap / weight. Supposing that exactly those before some source are
        capped gives a level that is never too high, and right for the first uncapped one. So the greatest holds.
        """
        weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
        cap = when(
            col("weight") > 0, col("source_size") * float(self._settings.max_epochs)
        ).otherwise(0.0)
        capped = sources.withColumn("weight", weight).withColumn("cap", cap)
        last_capped_first = [try_divide("cap", "weight").desc(), "source"]
        totals = materialize(
            RangePartitionedTable(capped, [], last_capped_first).running_totals(
                "cap", "weight", "source_size"
            )
        )
        left_over = col("source_size_total") * float(self._settings.budget) - (
            col("cap_total") - col("cap_upto")
        )
        level = (
            totals.agg(F.max(try_divide(left_over, "weight_upto"))).first()[0] or 0.0
        )
        return totals.select(
            "source",
            "source_size",
            "weight",
            least("cap", level * col("weight")).alias("target"),
        )

    def _with_blocks(self, sources: DataFrame) -> DataFrame:
        quota = least(
            F.round("target"),
            floor(col("source_size") * float(self._settings.max_epochs)),
        )
        block = self._settings.block_tokens
        counted = sources.withColumns(
            {"quota": quota.cast("bigint"), "sources": lit(1)}
        )
        counted = counted.withColumn(
            "blocks", _integer_divide(col("quota") + block - 1, block)
        )
        totals = RangePartitionedTable(counted, [], ["source"]).running_totals(
            "blocks", "sources"
        )
        renamed = totals.withColumnsRenamed(
            {"sources_upto": "source_no", "blocks": "n_blocks"}
        )
        return renamed.select(
            *sources.columns, "source_no", "quota", "n_blocks", "blocks_upto"
        )

    def _rows_with_sources(self) -> DataFrame:
        return lookup_join(
            self._rows, self.sources, ["source"], ["row_no"], "inner", nulls_match=True
        )

    def _placed_pieces(self) -> DataFrame:
        """The part of each document that each block holds, with the block's slot."""
        block = self._settings.block_tokens
        size = col("size")
        quota = col("quota")
        rows = self._rows_with_sources().filter((size > 0) & (quota > 0))
        epochs = explode(
            sequence(lit(0), _integer_divide(quota - 1, col("source_size")))
        ).alias("epoch")
        passes = rows.select(*self._rows.columns, "source_no", "quota", epochs)
        passes = passes.withColumn(
            "draw", xxhash64(lit(self._settings.seed), "epoch", "version")
        )
        stream = RangePartitionedTable(
            passes, ["source_no"], ["epoch", "draw", "row_no"]
        ).running_totals("size")
        start = col("size_upto") - size
        stop = least("size_upto", quota)
        blocks = explode(
            sequence(_integer_divide(start, block), _integer_divide(stop - 1, block))
        )
        block_start = col("block") * block
        first = greatest(start, block_start)
        extent = {
            "position": first - block_start,
            "first_token": first - start,
            "n_tokens": least(stop, block_start + block) - first,
        }
        pieces = (
            stream.filter(start < quota).withColumn("block", blocks).withColumns(extent)
        )
        return pieces.join(self.schedule(), ["source_no", "block"])


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend.cast("bigint"), lit(divisor).cast("bigint"))
