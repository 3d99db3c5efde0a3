"""Detect benchmark items in documents using MinHash containment search, partitioned by set size.

A signature is the k smallest hashes of a text's shingles. The Jaccard similarity of a short item and a long document
is tiny even if the document contains the item, so no single k fits all pairs. As in LSH Ensemble (Zhu, Nargesian, Pu
and Miller, 2016), sets are partitioned by size, and the bounds of two partitions determine the signature length:

- A document that contains an item shares at least m of its q shingles. The smallest shared hash is guaranteed to be
  among the item's q - m + 1 smallest.
- It is among the k smallest of a document with up to u shingles, except with probability at most (1 - k/u) ** m.

Shingles common to many items, such as an instruction repeated above every question, rank last in a signature and do
not count towards m. Otherwise every document with that phrase would be a candidate for all of those items.

Candidate pairs, whose signatures share a hash, are then verified by exact comparison of their full shingle sets.
The implementation uses only built-in Spark SQL functions.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wagemill.llm.cluster import CheckpointFn, temporary_checkpoints, materialize
from wagemill.llm.documents import DOCUMENT_KEY, Documents
from wagemill.operators.joins import fits_broadcast, lookup_join

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_RARE_SHINGLE_MAX_ITEMS = 16


@dataclass(frozen=True)
class ContainmentSettings:
    """Containment search settings. ``miss_rate`` bounds the false negative probability; 0 guarantees full recall."""

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6
    item_id_column: str = "item_id"
    item_text_column: str = "text"

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_containment <= 1
            or not 0 <= self.miss_rate < 1
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def threshold(self) -> Decimal:
        """``min_containment`` as an exact decimal, so that 12 of 15 shingles meet a threshold of 0.8."""
        return Decimal(str(self.min_containment))

    def signature_share(self, item_partition: int) -> float:
        """Return the ratio k / u a document signature needs for items with m of at least ``2 ** item_partition``."""
        return 1 - self.miss_rate ** (1 / 2**item_partition)


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the sorted matching ``item_ids`` and their ``max_containment`` per row.

    Words are runs of letters and digits, compared case-insensitively. A document contains an item if at least
    ``min_containment`` of the item's distinct shingles occur anywhere in its text, regardless of document length.
    An item with fewer words than a shingle must occur in full.

    Null or empty texts and items never match. A clean row has no item ids and a containment of 0. An item with a
    null id still marks a row as contaminated, but is not listed. Rows with null or duplicate ids each get a result.
    An empty corpus returns no rows, and an empty benchmark no matches. Other input columns are not read.
    """
    corpus = Documents(docs, id_column, text_column)
    doc_keys = docs.select(*corpus.key, corpus.id.alias("doc_id"))
    return doc_keys.join(
        _find_contaminated_docs(corpus, benchmark, settings), DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        col("max_containment").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("max_containment", lit(0.0)).alias("max_containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`contained_items` flags as contaminated, preserving all input columns."""
    corpus = Documents(docs, id_column, text_column)
    return corpus.without(
        _broadcast_if_small(
            _find_contaminated_docs(corpus, benchmark, settings).select(*DOCUMENT_KEY)
        )
    )


def expand_with_unique_lines(
    benchmark: DataFrame,
    min_words: int = 10,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return the item ids and texts, plus an extra item for each line of ``min_words`` or more unique to one item.

    Line deduplication can remove part of a leaked item. Matching the remaining lines still detects the leak.
    """
    source = Documents(benchmark, settings.item_id_column, settings.item_text_column)
    items = benchmark.select(source.id.alias("id"), source.text.alias("text"))
    lines = items.select(
        "id", xxhash64("text").alias("item"), explode(split("text", "\n")).alias("line")
    )
    by_line = lines.filter(size(_words(col("line"))) >= min_words).groupBy("line")
    unique_lines = by_line.agg(
        F.min("id").alias("id"), (F.min("item") == F.max("item")).alias("unique")
    ).filter("unique")
    return items.union(unique_lines.select("id", "line")).toDF(
        settings.item_id_column, settings.item_text_column
    )


def _find_contaminated_docs(
    corpus: Documents, benchmark: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return the document key, ``item_ids`` and ``max_containment`` of each contaminated document."""
    texts = corpus.keyed()
    with temporary_checkpoints(texts.sparkSession) as checkpoint:
        items = checkpoint(_deduplicate_items(benchmark, settings))
        index = checkpoint(_build_signature_index(items, checkpoint))
        min_partitions = dict(index.groupBy("width").agg(F.min("partition")).collect())
        ratio_by_width = {
            width: settings.signature_share(partition)
            for width, partition in min_partitions.items()
        }
        signatures = _compute_signatures(
            texts, ratio_by_width or {settings.shingle_words: 0.0}
        )
        hash_matches = lookup_join(
            signatures, index.drop("width"), ["hash"], DOCUMENT_KEY, "inner"
        )
        ratio = array(
            *[lit(settings.signature_share(partition)) for partition in range(31)]
        )[col("partition")]
        candidates = hash_matches.filter(col("rank") < ceil(ratio * col("size_bound")))
        candidates = checkpoint(
            candidates.select(*DOCUMENT_KEY, "width", "item").distinct()
        )
        matches = _verified(candidates, texts, items).select(
            "*", explode_outer("ids").alias("item_id")
        )
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        return materialize(
            matches.groupBy(*DOCUMENT_KEY).agg(
                item_ids, F.max("containment").alias("max_containment")
            )
        )


def _deduplicate_items(
    benchmark: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return one row per word sequence, with its ``ids``, ``shingles`` of ``width`` words and ``needed`` overlap."""
    source = Documents(benchmark, settings.item_id_column, settings.item_text_column)
    items = benchmark.select(
        source.id.alias("id"), _words(source.text).alias("words")
    ).filter(size("words") > 0)
    items = items.groupBy("words").agg(collect_set("id").alias("ids"))
    items = items.withColumn("width", least(size("words"), lit(settings.shingle_words)))
    items = items.select(
        monotonically_increasing_id().alias("item"),
        "ids",
        "width",
        _shingles().alias("shingles"),
    )
    return items.withColumn(
        "needed", ceil(size("shingles") * lit(settings.threshold)).cast("int")
    )


def _build_signature_index(items: DataFrame, keep: CheckpointFn) -> DataFrame:
    """Return one row per ``hash`` in each item's signature, with the item's size ``partition``."""
    shingles = items.select(
        "item", "width", "needed", size("shingles").alias("size"), explode("shingles")
    )
    hashes = shingles.withColumn("hash", xxhash64(split("col", " "))).drop("col")
    common_hashes = keep(
        hashes.groupBy("hash").count().filter(col("count") > _RARE_SHINGLE_MAX_ITEMS)
    )
    item_window = Window.partitionBy("item")
    min_rare_overlap = greatest(
        col("needed") - count("count").over(item_window), lit(1)
    )
    rank = row_number().over(item_window.orderBy(asc_nulls_first("count"), "hash"))
    ranked = lookup_join(hashes, common_hashes, ["hash"], ["item"]).withColumns(
        {"rank": rank, "partition": length(F.bin(min_rare_overlap)) - 1}
    )
    return ranked.filter("rank <= size - needed + 1").select(
        "item", "width", "partition", "hash"
    )


def _compute_signatures(
    texts: DataFrame, ratio_by_width: dict[int, float]
) -> DataFrame:
    """Return each signature ``hash`` and its ``rank``, per document and per shingle ``width`` used by any item.

    The signature is sized for the partition with the smallest items; other partitions use a prefix of it.
    """
    specs = [
        struct(lit(width).alias("width"), lit(ratio).alias("share"))
        for width, ratio in ratio_by_width.items()
    ]
    tokenised = _with_words(texts).select("*", inline(array(*specs)))
    hashes = transform(
        _shingle_starts(), lambda start: xxhash64(F.slice("words", start, col("width")))
    )
    hashed = tokenised.select(
        *DOCUMENT_KEY,
        "width",
        "share",
        _evaluate_once(array_distinct(hashes)).alias("hashes"),
    )
    # Partition documents by shingle count on a log scale, with four size partitions per doubling.
    size_bound = ceil(F.pow(2.0, ceil(4 * log2(greatest(size("hashes"), lit(1)))) / 4))
    bounded = hashed.withColumn("size_bound", size_bound)
    signature = F.slice(
        sort_array("hashes"), 1, ceil(col("share") * col("size_bound")).cast("int")
    )
    return bounded.select(
        *DOCUMENT_KEY,
        "width",
        "size_bound",
        posexplode(signature).alias("rank", "hash"),
    )


def _verified(candidates: DataFrame, texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return the candidate pairs that meet the containment threshold, with their ``containment`` and ``ids``."""
    candidate_docs = candidates.groupBy(*DOCUMENT_KEY).agg(
        collect_set("width").alias("widths")
    )
    candidate_docs = texts.join(
        _broadcast_if_small(candidate_docs), DOCUMENT_KEY
    ).dropDuplicates(DOCUMENT_KEY)
    doc_shingles = _with_words(candidate_docs).withColumn("width", explode("widths"))
    doc_shingles = doc_shingles.select(
        *DOCUMENT_KEY, explode(_shingles()).alias("shingle")
    )
    pairs = lookup_join(
        candidates.drop("width"), items, ["item"], DOCUMENT_KEY, "inner"
    )
    pair_columns = [*DOCUMENT_KEY, "item", "needed", "size"]
    item_shingles = pairs.withColumn("size", size("shingles")).select(
        *pair_columns, explode("shingles").alias("shingle")
    )
    overlaps = (
        item_shingles.join(doc_shingles, [*DOCUMENT_KEY, "shingle"], "left_semi")
        .groupBy(*pair_columns)
        .count()
    )
    matches = overlaps.filter(col("count") >= col("needed"))
    matches = matches.select(
        *DOCUMENT_KEY, "item", (col("count") / col("size")).alias("containment")
    )
    return lookup_join(
        matches, items.select("item", "ids"), ["item"], DOCUMENT_KEY, "inner"
    )


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    return broadcast(table) if fits_broadcast(table) else table


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_ALPHANUMERIC_PATTERN), 0)


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so Spark does not inline it into every lambda and filter that uses it."""
    return explode(array(value))


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("words", _evaluate_once(_words(col("text")))).drop("text")


def _shingle_starts() -> Column:
    n_shingles = size("words") - col("width") + 1
    return when(n_shingles > 0, sequence(lit(1), n_shingles)).otherwise(array())


def _shingles() -> Column:
    shingles = transform(
        _shingle_starts(),
        lambda start: array_join(F.slice("words", start, col("width")), " "),
    )
    return array_distinct(shingles)
