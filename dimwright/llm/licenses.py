"""Licence notice detection with a trained paragraph classifier, using only DataFrame operations.

A multinomial logistic regression on binary unigram and bigram features predicts the licence family of a paragraph, or
labels it unknown. An L1 penalty keeps the model sparse, and a holdout set calibrates the unknown class. A prediction is
confirmed only if the paragraph also matches a template of the predicted family. Some texts use one line per paragraph
and others are hard-wrapped, so both single lines and blocks of lines between blank lines are classified.

The fitted model is inlined as literals in one expression, so a scan is a single pass with no shuffle or broadcast.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_prepend,
    array_remove,
    array_union,
    bool_and,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    element_at,
    exists,
    exp,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dimwright.llm.frames import sample_by_hash, select_id_and_text
from dimwright.llm.license_templates import (
    LICENSE_FAMILIES,
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    LicenseFamily,
)
from dimwright.sources.scratch import materialize, scratch_scope

UNKNOWN = "unknown"
LINE_BREAK = "\n"
BLANK_LINE = r"\n\s*\n"

# Minimum fraction of a template's bigrams that a paragraph must contain to match it.
MIN_SIMILARITY = 0.8

# Within this many words and lines of another family's notice, "All rights reserved" is part of its copyright header.
_MAX_HEADER_DISTANCE = 40
_RIGHTS_RESERVED_PHRASE = "rights reserved"

_EXAMPLES_PER_CLASS = 300
_DROPPED_WORD_PERCENT = 10
_HOLDOUT_MODULUS = 4
_COMMON_NGRAM_THRESHOLD = 0.01
_TEMPERATURES = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0]
_UNKNOWN_SHIFTS = [step / 2 for step in range(-6, 7)]


def _literal(value: Any, schema: str) -> Column:
    """Build a nested literal from JSON. The optimizer constant-folds it, so it is parsed only once."""
    return from_json(lit(json.dumps(value)), schema)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _split_words(text: Column) -> Column:
    return array_remove(split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _bigrams(words: Column) -> Column:
    count = greatest(F.size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: concat_ws(" ", a, b),
    )


def _ngrams(words: Column) -> Column:
    return concat(words, _bigrams(words))


def _template_similarity(ngrams: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's bigrams that occurs in a paragraph's n-grams."""
    return array_max(
        transform(
            templates,
            lambda bigrams: F.size(array_intersect(ngrams, bigrams)) / F.size(bigrams),
        )
    )


def _softmax_probability(logits: Column, class_logit: Column) -> Column:
    return 1 / aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - class_logit)
    )


def _create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        inline(_literal(rows, f"array<struct<{schema}>>"))
    )


@dataclass(frozen=True)
class LicenseClassifier:
    """A fitted licence classifier. Model size depends on the templates, not on the corpus.

    Attributes:
        classes: ``unknown``, followed by the family names.
        intercepts: The logit of each class for a paragraph with no in-vocabulary n-grams.
        weights: The per-class coefficients of each in-vocabulary n-gram.
        templates: The bigrams of each template, keyed by family.
    """

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        docs: DataFrame,
        families: Sequence[LicenseFamily] = LICENSE_FAMILIES,
        *,
        paragraph_break: str = LINE_BREAK,
        max_background_paragraphs: int = 4000,
    ) -> Self:
        """Train on synthetic notices for each family, augmented with random word dropout, and on corpus paragraphs.

        The corpus supplies examples of the unknown class: a hash-based sample of at most ``max_background_paragraphs``,
        one per document, excluding those that match a template. N-grams common in that sample are not used as features.
        With an empty corpus, the unknown class is learnt from the hard negatives alone.
        """
        spark = docs.sparkSession
        classes = [UNKNOWN, *(family.name for family in families)]
        templates = _build_template_bigrams(spark, families)
        background = _sample_background_examples(
            docs, paragraph_break, max_background_paragraphs, templates
        )
        examples = materialize(
            _generate_notice_examples(spark, families)
            .unionByName(background)
            .coalesce(1)
        )
        is_holdout = pmod("draw", lit(_HOLDOUT_MODULUS)) == 0
        vocabulary = _build_vocabulary(examples.where(~is_holdout))
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "ngrams", "features", binary=True
        )
        regression = LogisticRegression(
            family="multinomial",
            regParam=1e-4,
            elasticNetParam=0.3,
            standardization=False,
            maxIter=40,
        ).fit(vectorizer.transform(examples.where(~is_holdout)))
        coefficients = zip(
            vocabulary, regression.coefficientMatrix.toArray().T.tolist(), strict=True
        )
        weights = {ngram: row for ngram, row in coefficients if any(row)}
        model = cls(
            classes, regression.interceptVector.toArray().tolist(), weights, templates
        )
        return model._calibrated(examples.where(is_holdout))

    def _calibrated(self, holdout: DataFrame) -> Self:
        """Return a copy with the temperature and unknown-class logit shift that maximize holdout log-likelihood."""
        grid = materialize(
            holdout.select(
                "label", self._logits(self._known(col("ngrams"))).alias("logits")
            )
        )
        grid = grid.withColumn("temperature", explode(lit(_TEMPERATURES)))
        grid = grid.withColumn("shift", explode(lit(_UNKNOWN_SHIFTS)))
        adjusted_logits = transform(
            "logits",
            lambda logit, label: logit / col("temperature")
            + (label == 0).cast("int") * col("shift"),
        )
        log_likelihood = F.sum(
            log(_softmax_probability(col("logits"), col("logits")[col("label")]))
        ).alias("likelihood")
        grid_scores = (
            grid.withColumn("logits", adjusted_logits)
            .groupBy("temperature", "shift")
            .agg(log_likelihood)
        )
        temperature, shift, _ = grid_scores.orderBy(
            desc("likelihood"), "temperature", "shift"
        ).first()
        unknown_intercept, *family_intercepts = (
            value / temperature for value in self.intercepts
        )
        weights = {
            ngram: [round(value / temperature, 4) for value in row]
            for ngram, row in self.weights.items()
        }
        return replace(
            self,
            intercepts=[unknown_intercept + shift, *family_intercepts],
            weights=weights,
        )

    def _known(self, ngrams: Column) -> Column:
        """Return the distinct in-vocabulary n-grams. They have only letters, digits and spaces, so need no escaping."""
        in_list = ", ".join(f"'{ngram}'" for ngram in self.weights)
        return array_distinct(
            call_function("filter", ngrams, expr(f"ngram -> ngram IN ({in_list})"))
        )

    def _logits(self, ngrams: Column) -> Column:
        weights = _literal(self.weights, "map<string, array<double>>")
        intercepts = _literal(self.intercepts, "array<double>")
        return aggregate(
            ngrams,
            intercepts,
            lambda acc, ngram: zip_with(acc, weights[ngram], lambda a, b: a + b),
        )

    def predictions(self, paragraphs: Column, min_probability: float) -> Column:
        """Classify an array of paragraphs, keeping those assigned to a family with at least ``min_probability``.

        Input structs have ``paragraph``, ``span`` and ``words`` fields. The output replaces ``words`` with ``family``
        (the first listed on a tie), ``probability``, ``similarity`` to that family's templates, and
        ``terms_similarity``, which ignores "rights reserved" templates. Each step transforms the array from the
        previous step, so no value is computed twice.
        """
        classes = _literal(self.classes, "array<string>")
        templates = _literal(self.templates, "map<string, array<array<string>>>")

        def build_prediction(scored: Column) -> Column:
            max_logit = array_max(scored["logits"])
            family = element_at(
                classes, array_position(scored["logits"], max_logit).cast("int")
            )
            terms_templates = F.filter(
                templates[family], lambda t: ~array_contains(t, _RIGHTS_RESERVED_PHRASE)
            )
            return struct(
                scored["paragraph"].alias("paragraph"),
                scored["span"].alias("span"),
                family.alias("family"),
                _softmax_probability(scored["logits"], max_logit).alias("probability"),
                _template_similarity(scored["ngrams"], templates[family]).alias(
                    "similarity"
                ),
                coalesce(
                    _template_similarity(scored["ngrams"], terms_templates), lit(0.0)
                ).alias("terms_similarity"),
            )

        candidates = transform(
            paragraphs, lambda p: p.withField("ngrams", _ngrams(p["words"]))
        )
        candidates = transform(
            candidates, lambda p: p.withField("known", self._known(p["ngrams"]))
        )
        candidates = F.filter(candidates, lambda p: F.size(p["known"]) > 0)
        candidates = transform(
            transform(
                candidates, lambda p: p.withField("logits", self._logits(p["known"]))
            ),
            build_prediction,
        )
        return F.filter(
            candidates,
            lambda p: (p["family"] != UNKNOWN) & (p["probability"] >= min_probability),
        )


def _build_template_bigrams(
    spark: SparkSession, families: Sequence[LicenseFamily]
) -> dict[str, list[list[str]]]:
    rows = [
        {"family": family.name, "texts": [*family.titles, *family.passages]}
        for family in families
    ]
    bigrams = transform(
        transform("texts", _split_words), lambda words: array_distinct(_bigrams(words))
    )
    templates = dict(
        _create_literal_df(spark, rows, "family: string, texts: array<string>")
        .select("family", bigrams)
        .collect()
    )
    if not templates or not all(
        family_templates and all(family_templates)
        for family_templates in templates.values()
    ):
        raise ValueError(
            "every licence family needs titles or passages, each of two words or more"
        )
    return templates


def _generate_notice_examples(
    spark: SparkSession, families: Sequence[LicenseFamily]
) -> DataFrame:
    """Generate roughly class-balanced training examples. The first variant of each sentence has no word dropout."""
    texts_by_class = [HARD_NEGATIVES]
    for family in families:
        title_notices = [
            template.format(title)
            for title in family.titles
            for template in NOTICE_TEMPLATES
        ]
        texts_by_class.append(
            (*title_notices, *family.passages * len(NOTICE_TEMPLATES))
        )
    rows = [
        {
            "label": label,
            "text": texts[i % len(texts)],
            "draw": i,
            "whole": i < len(texts),
        }
        for label, texts in enumerate(texts_by_class)
        for i in range(max(_EXAMPLES_PER_CLASS, len(texts)))
    ]
    examples = _create_literal_df(
        spark, rows, "label: int, text: string, draw: long, whole: boolean"
    )
    examples = examples.withColumn("draw", xxhash64("label", "draw"))

    def should_keep_word(_word: Column, index: Column) -> Column:
        return col("whole") | (
            pmod(xxhash64("draw", index), lit(100)) >= _DROPPED_WORD_PERCENT
        )

    examples = examples.withColumn(
        "words", F.filter(_split_words(col("text")), should_keep_word)
    )
    return examples.select(
        "label",
        "draw",
        _ngrams(col("words")).alias("ngrams"),
        lit(False).alias("from_corpus"),
    )


def _sample_background_examples(
    docs: DataFrame, paragraph_break: str, size: int, templates: Mapping[str, list]
) -> DataFrame:
    sample = sample_by_hash(select_id_and_text(docs), size, "doc_id").withColumn(
        "draw", xxhash64("text")
    )
    paragraphs = split("text", paragraph_break)
    sample = sample.select(
        "draw",
        _split_words(paragraphs[pmod(F.hash("text"), F.size(paragraphs))]).alias(
            "words"
        ),
    )
    # Materialize first, or the filter below would re-tokenise each paragraph for every template.
    sample = materialize(
        sample.select(
            lit(0).alias("label"), "draw", _ngrams(col("words")).alias("ngrams")
        )
    )
    all_templates = _literal(
        [bigrams for family in templates.values() for bigrams in family],
        "array<array<string>>",
    )
    negatives = sample.where(
        _template_similarity(col("ngrams"), all_templates) < MIN_SIMILARITY
    )
    return negatives.withColumn("from_corpus", lit(True))


def _build_vocabulary(examples: DataFrame) -> list[str]:
    """Return the n-grams of the notices and hard negatives, excluding those that are common in corpus paragraphs."""
    max_doc_freq = max(
        5, _COMMON_NGRAM_THRESHOLD * examples.where("from_corpus").count()
    )
    by_ngram = examples.select(
        "from_corpus", explode(array_distinct("ngrams")).alias("ngram")
    ).groupBy("ngram")
    flagged = by_ngram.agg(
        (~bool_and("from_corpus") & (count_if("from_corpus") <= max_doc_freq)).alias(
            "wanted"
        )
    )
    return sorted(row.ngram for row in flagged.where("wanted").collect())


def _paragraph_struct(start: Column, span: Column, words: Column) -> Column:
    return struct(start.alias("paragraph"), span.alias("span"), words.alias("words"))


def _notice_end(notice: Column) -> Column:
    return notice["paragraph"] + notice["span"]


def _wrapped_paragraphs(lines: Column, confirmed_indices: Column) -> Column:
    """Return the multi-line paragraphs delimited by lines with no words, both whole and split at ``confirmed_indices``.

    Each paragraph is assigned one family, so without the split a single-line notice could mask an adjacent wrapped one.
    """

    def split_at(breaks: Column) -> Column:
        lower = array_prepend(breaks, -1)
        upper = array_append(breaks, F.size(lines))
        return zip_with(
            lower,
            upper,
            lambda a, b: struct((a + 1).alias("first"), (b - a - 1).alias("span")),
        )

    def merge_lines(run: Column) -> Column:
        return _paragraph_struct(
            run["first"],
            run["span"],
            flatten(F.slice(lines, run["first"] + 1, run["span"])),
        )

    blank_indices = array_compact(
        transform(lines, lambda words, i: when(F.size(words) == 0, i))
    )
    runs = _bind_once(
        blank_indices,
        lambda blanks: array_union(
            split_at(blanks), split_at(sort_array(concat(blanks, confirmed_indices)))
        ),
    )
    return transform(F.filter(runs, lambda run: run["span"] > 1), merge_lines)


def _unconfirm_header_notices(
    notices: Column, lines: Column, min_similarity: float
) -> Column:
    """Clear ``confirmed`` on notices that only reserve rights in the header of another family's licence."""

    def is_nearby(notice: Column, other: Column) -> Column:
        start = least(_notice_end(notice), _notice_end(other))
        gap = greatest(notice["paragraph"], other["paragraph"], start) - start
        return (gap <= _MAX_HEADER_DISTANCE) & (
            F.size(flatten(F.slice(lines, start + 1, gap))) <= _MAX_HEADER_DISTANCE
        )

    def has_terms(notice: Column) -> Column:
        return notice["terms_similarity"] >= min_similarity

    def update_confirmed(notice: Column) -> Column:
        in_header = exists(
            notices,
            lambda other: has_terms(other)
            & (other["family"] != notice["family"])
            & is_nearby(notice, other),
        )
        confirmed = notice["confirmed"] & (has_terms(notice) | ~in_header)
        return notice.withField("confirmed", confirmed).dropFields("terms_similarity")

    return transform(notices, update_confirmed)


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    *,
    paragraph_break: str | None = None,
    min_probability: float = 0.5,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Classify every line and wrapped paragraph of each text, or the segments split by a ``paragraph_break`` regex.

    Returns one row per input row: ``doc_id``; ``license``, the first confirmed family in the text or ``unknown``;
    ``families``, all confirmed ones in alphabetical order; and ``notices``, every prediction with a ``confirmed`` flag.
    A notice covers ``span`` lines or segments from the zero-based index ``paragraph``. A wrapped paragraph is omitted
    if a single-line prediction makes it redundant, and "All rights reserved" in a licence's header is not confirmed.

    A null or empty text has no notices. Null and duplicate ids pass through, other columns are ignored, and empty input
    returns an empty DataFrame.
    """

    def classify(paragraphs: Column) -> Column:
        predictions = classifier.predictions(paragraphs, min_probability)
        return transform(
            predictions,
            lambda p: p.withField("confirmed", p["similarity"] >= min_similarity),
        )

    def supersedes(line: Column, paragraph: Column) -> Column:
        is_inside = (paragraph["paragraph"] <= line["paragraph"]) & (
            line["paragraph"] < _notice_end(paragraph)
        )
        return (
            is_inside
            & (line["family"] == paragraph["family"])
            & (line["confirmed"] | ~paragraph["confirmed"])
        )

    def add_wrapped_notices(line_notices: Column, lines: Column) -> Column:
        wrapped = classify(
            _wrapped_paragraphs(
                lines, F.filter(line_notices, lambda n: n["confirmed"])["paragraph"]
            )
        )
        new_notices = F.filter(
            wrapped, lambda p: ~exists(line_notices, lambda line: supersedes(line, p))
        )
        return sort_array(concat(line_notices, new_notices))

    def detect_notices(lines: Column) -> Column:
        detected = classify(
            transform(lines, lambda words, i: _paragraph_struct(i, lit(1), words))
        )
        if paragraph_break is None:
            detected = _bind_once(
                detected, lambda line_notices: add_wrapped_notices(line_notices, lines)
            )
        return _bind_once(
            detected,
            lambda notices: _unconfirm_header_notices(notices, lines, min_similarity),
        )

    notices = _bind_once(
        transform(split("text", paragraph_break or LINE_BREAK), _split_words),
        detect_notices,
    )
    confirmed_families = F.filter("notices", lambda n: n["confirmed"])["family"]
    return (
        select_id_and_text(docs)
        .select("doc_id", notices.alias("notices"))
        .select(
            "doc_id",
            coalesce(get(confirmed_families, 0), lit(UNKNOWN)).alias("license"),
            sort_array(array_distinct(confirmed_families)).alias("families"),
            "notices",
        )
    )
