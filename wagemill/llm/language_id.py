"""Word-level language identification, using a conditional random field (CRF) to detect code-switching."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    create_map,
    exists,
    explode,
    lit,
    regexp_extract_all,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from wagemill.llm import batches
from wagemill.llm.cluster import ship_library
from wagemill.llm.crf import LinearChainCRF, PackedSequences, Tokens, fit_crf
from wagemill.llm.documents import Documents, quoted_col, with_result_columns

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
# Matches up to 160 characters, ending at a word boundary where possible.
_SNIPPET_PATTERN = r"(?s).{1,120}\S{0,40}"
_MAX_SEQUENCE_WORDS = 256
_SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("stop", pa.int64()), ("lang", pa.string())]
)
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("lang_spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """The supported languages and the CRF that labels words with them. Uses about 1 MB per language."""

    languages: Sequence[str]
    field: LinearChainCRF | None

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        """Return one struct per text, with the fields that :func:`identify_languages` adds."""
        tokens = Tokens([text if any(map(str.isalpha, text)) else "" for text in texts])
        if self.field is None or not len(tokens.types):
            return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION_TYPE)
        marginals = self.field.marginals(
            tokens, PackedSequences(_split_sequence_lengths(tokens.counts))
        )
        text_indices = batches.owners(tokens.counts)
        prob_sums = np.stack(
            [
                np.bincount(text_indices, lang_probs, len(texts))
                for lang_probs in marginals
            ]
        )
        lang_names = pa.array([*self.languages, UNDETERMINED])
        lang_pred = lang_names.take(
            np.where(tokens.counts > 0, prob_sums.argmax(axis=0), len(self.languages))
        )
        score = np.minimum(prob_sums.max(axis=0) / np.maximum(tokens.counts, 1), 1.0)

        labels = marginals.argmax(axis=0)
        first_tokens = batches.find_run_starts(text_indices, labels)
        last_tokens = np.append(first_tokens[1:], len(labels)) - 1
        span_fields = [
            tokens.starts[first_tokens],
            tokens.stops[last_tokens],
            lang_names.take(labels[first_tokens]),
        ]
        offsets = batches.sizes_to_offsets(
            np.bincount(text_indices[first_tokens], minlength=len(texts))
        )
        spans = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(span_fields, fields=list(_SPAN_TYPE))
        )
        return pa.StructArray.from_arrays(
            [lang_pred, score.round(9), spans], fields=list(_PREDICTION_TYPE)
        )


def fit_language_model(
    labelled_docs: DataFrame,
    max_runs: int = 6000,
    max_languages: int = 256,
    seed: int = 42,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Train on a sample of at most ``max_runs`` snippets of up to 160 characters, stratified evenly by language.

    Each document has a single language label, so mixed-language training data is synthesised: snippets from anywhere
    in the sampled documents are shuffled together, and every word is labelled with the language of its document.

    Rows with a null language or no letters are ignored, and duplicate texts count once. If no rows remain, the
    model has no languages. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    examples = labelled_docs.select(
        quoted_col(text_column).cast("string"), quoted_col(lang_column).cast("string")
    )
    examples = examples.toDF("text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    examples = examples.withColumn("draw", xxhash64(lit(seed), "text") / 2.0**64 + 0.5)
    text_counts = dict(
        examples.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(text_counts) > min(max_languages, max_runs):
        raise ValueError(
            f"the column {lang_column} holds more than {min(max_languages, max_runs)} languages"
        )
    snippets = (
        _sample_snippets(examples, text_counts, max_runs // len(text_counts), seed)
        if text_counts
        else []
    )
    tokens = Tokens([snippet for snippet, _ in snippets])
    if not len(tokens.types):
        return LanguageModel([], None)
    languages = sorted({lang for _, lang in snippets})
    labels = np.repeat([languages.index(lang) for _, lang in snippets], tokens.counts)
    lengths = _split_sequence_lengths(np.array([len(labels)]))
    return LanguageModel(languages, fit_crf(tokens, labels, len(languages), lengths))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to every row.

    Each word gets a probability for each language. ``lang_pred`` is the language with the highest mean probability,
    and ``score`` is that mean: the expected fraction of words in that language. Ties are broken by sort order.
    ``lang_spans`` lists the contiguous single-language spans, with zero-based character offsets.

    Null texts and texts without letters get 'und' with score 0, as do all texts if the model has no languages.
    Long texts are not truncated. Duplicate rows are each labelled, and empty input gives empty output.
    Input columns with the same names as the result columns are replaced. No shuffle is required.
    """
    return with_result_columns(
        docs, text_column, _make_predict_udf(docs, model)("text")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all in the model) with a score of at least ``min_score``.

    Texts without letters are always dropped. A model with no languages cannot classify the rest, so it keeps them.
    """
    text = Documents(docs, text_column=text_column).text
    if not model.languages:
        return docs.filter(text.rlike(_LETTER_PATTERN))
    allowed_langs = list(model.languages if languages is None else languages)

    def is_accepted(prediction: Column) -> Column:
        return (
            prediction["lang_pred"].isin(allowed_langs)
            & (prediction["score"] >= min_score)
            & (prediction["score"] > 0)
        )

    return docs.filter(exists(array(_make_predict_udf(docs, model)(text)), is_accepted))


def _make_predict_udf(
    docs: DataFrame, model: LanguageModel
) -> Callable[[Column | str], Column]:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        chunks = (
            batches.decode_texts(texts[start:stop])
            for start, stop in batches.text_chunk_ranges(texts)
        )
        return pa.concat_arrays(
            [
                pa.array([], _PREDICTION_TYPE),
                *map(broadcast_model.value.predict, chunks),
            ]
        )

    return predict


def _sample_snippets(
    examples: DataFrame, text_counts: dict[str, int], n_per_lang: int, seed: int
) -> list[tuple[str, str]]:
    """Sample snippets per language. Prefiltering to about ``n_per_lang`` texts each bounds the rows to be ranked."""
    count_by_lang = create_map(
        *[lit(value) for pair in text_counts.items() for value in pair]
    )
    texts = examples.filter(col("draw") * count_by_lang[col("lang")] <= n_per_lang)
    snippets = texts.select(
        explode(regexp_extract_all("text", lit(_SNIPPET_PATTERN), 0)).alias("run"),
        "lang",
    )
    snippets = (
        snippets.filter(col("run").rlike(_LETTER_PATTERN))
        .distinct()
        .withColumn("draw", xxhash64(lit(seed + 1), "run"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "run"))
    sampled = snippets.withColumn("rank", rank).filter(col("rank") <= n_per_lang)
    shuffled = sorted(sampled.select(xxhash64("draw"), "run", "lang").collect())
    return [(snippet, lang) for _, snippet, lang in shuffled]


def _split_sequence_lengths(word_counts: np.ndarray) -> np.ndarray:
    """Return sequence lengths that split long texts into near-equal parts, so they can be labelled as a batch."""
    n_sequences = -(-word_counts // _MAX_SEQUENCE_WORDS)
    return (
        np.repeat(word_counts, n_sequences) + batches.concat_ranges(0, n_sequences)
    ) // np.repeat(n_sequences, n_sequences)
