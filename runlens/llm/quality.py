"""Quality filtering with weak supervision, using only built-in Spark expressions.

Each rule is a labelling function that votes good or bad, or abstains. Expectation-maximisation
(EM) estimates each rule's class-conditional vote probabilities from the agreement between rules,
without labelled data (Dawid and Skene, 1979). Documents are then filtered on their posterior
probability of being good. The text is read once and never shuffled, because fitting only needs
the document count for each vote pattern.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import evaluate_once
from runlens.scratch import ScratchDir, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that for it with as was on be by are this from have
    der die und das den von zu mit ist des im nicht ein eine auf für als sich
    le la les de et un une du en que pour dans sur au par avec est
    el los las y del se por con una para es al
""".split()

_WINDOW_WORDS = 3
_VOTES = -1, 0, 1
# Initial probabilities of _VOTES for a good document; reversed for a bad document.
_INITIAL_VOTE_PROBS = 0.1, 0.5, 0.4
# Probability floors ensure that any rule can be outvoted and abstentions carry little weight.
_MIN_VOTE_PROBS = 0.01, 0.1, 0.01
# Smoothing pseudo-count, in documents, that stabilises the fit on small tables.
_PSEUDO_DOCUMENTS = 4.0


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that votes -1 if ``bad`` holds, else 1 if ``good`` holds, else abstains.

    Both are SQL predicates on the fields returned by :func:`compute_text_signals`.
    """

    name: str
    bad: str
    good: str = "false"

    @property
    def vote(self) -> Column:
        """The rule's vote: -1 (bad), 1 (good) or 0 (abstain)."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    QualityRule(
        "stop_words", "n_stop_words < 0.02 * n_words", "n_stop_words > 0.08 * n_words"
    ),
    QualityRule(
        "letters", "n_letters < 0.8 * word_chars", "n_letters > 0.93 * word_chars"
    ),
    QualityRule(
        "sentences", "n_sentences < 0.01 * n_words", "n_sentences > 0.04 * n_words"
    ),
    QualityRule(
        "line_ends", "n_ended_lines < 0.3 * n_lines", "n_ended_lines > 0.9 * n_lines"
    ),
    QualityRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    QualityRule("symbols", "n_symbols > 0.1 * n_words"),
    QualityRule("letterless_words", "n_letterless_words > 0.2 * n_words"),
    QualityRule("punctuation_runs", "n_punctuation_runs > 0.1 * n_words"),
    QualityRule("capitals", "n_capitals > 0.3 * n_letters"),
    QualityRule("digits", "n_digits > 0.2 * word_chars"),
    QualityRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_phrases", "n_repeat_words > 0.5 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's vote probabilities per class.

    Each rule's entry holds the probabilities of voting bad, abstaining and voting good.
    """

    prior: float
    if_good: tuple[tuple[float, ...], ...]
    if_bad: tuple[tuple[float, ...], ...]

    @property
    def accuracies(self) -> tuple[float, ...]:
        """The accuracy of each rule, excluding abstentions."""

        def accuracy(good_probs: Sequence[float], bad_probs: Sequence[float]) -> float:
            p_correct = self.prior * good_probs[-1] + (1 - self.prior) * bad_probs[0]
            p_incorrect = self.prior * good_probs[0] + (1 - self.prior) * bad_probs[-1]
            return p_correct / (p_correct + p_incorrect)

        return tuple(map(accuracy, self.if_good, self.if_bad))

    def posterior(self, votes_col: str = "votes") -> Column:
        """Return the probability that a document is good, given its array of votes."""
        terms = [f"{math.log(self.prior / (1 - self.prior))}D"]
        for rule_idx, probs in enumerate(zip(self.if_good, self.if_bad)):
            weights = ", ".join(f"{math.log(good / bad)}D" for good, bad in zip(*probs))
            terms.append(f"array({weights})[{votes_col}[{rule_idx}] + 1]")
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Score the quality of each row's ``text``.

    Returns ``doc_id``, the fields of :func:`compute_text_signals`, ``votes`` in rule order,
    ``p_good``, ``base_failed`` and ``kept``. A text with fewer than 50 words, or with over half
    its words in repeated phrases, is flagged ``base_failed`` and rejected. Any other text is kept
    if ``p_good`` is at least ``threshold``.

    Every row is scored, including duplicates and rows with a null id. Null text is treated as
    empty and fails the base check. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.
    """
    scored = _apply_quality_rules(docs, F.col("doc_id"), rules, threshold)
    return scored.withColumnRenamed("carried", "doc_id")


def filter_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with their original columns."""
    return (
        _apply_quality_rules(docs, F.struct("*"), rules, threshold)
        .filter("kept")
        .select("carried.*")
    )


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the counts available to rules. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words. Lines are split on line feeds, ignoring blank
    lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by a word trigram that occurs more than once.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def build_signals(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        residual_chars = parts["marks"]
        word_chars = F.length(F.array_join(words, ""))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": _count_matches(residual_chars, SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_ended_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
            "n_sentences": _count_matches(text, r"[.!?](?<=\p{L}.)(?!\S)")
            + _count_matches(residual_chars, "[。！？]"),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_letterless_words": F.size(F.filter(words, _has_no_letter)),
            "n_punctuation_runs": _count_matches(text, r"[!?#*$%&|<>=~^_]{2,}"),
            "n_letters": word_chars - _count_matches(residual_chars, r"\P{L}"),
            "n_capitals": _count_matches(residual_chars, r"\p{Lu}"),
            "n_digits": _count_matches(residual_chars, r"\p{Nd}"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    # Text is mostly lowercase letters and whitespace, so stripping them makes repeated scans cheap.
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("marks"),
    )
    return evaluate_once(parts, build_signals)


def fit_label_model(
    votes_df: DataFrame,
    rule_count: int,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> LabelModel:
    """Fit the label model to the ``votes`` column using expectation-maximisation.

    The model is initialised as a majority vote, which determines which latent class is good.
    """
    initial_probs = _INITIAL_VOTE_PROBS, _INITIAL_VOTE_PROBS[::-1]
    model = LabelModel(0.5, *((probs,) * rule_count for probs in initial_probs))
    with ScratchDir(votes_df.sparkSession) as scratch:
        # There are at most 3 ** rule_count vote patterns, regardless of corpus size.
        patterns = votes_df.groupBy("votes").agg(F.count("*").alias("size"))
        patterns = scratch.keep(patterns.coalesce(1)).coalesce(1)
        for _ in range(max_iterations):
            expected_counts = (
                patterns.select(
                    "size", model.posterior().alias("p_good"), F.posexplode("votes")
                )
                .groupBy("pos", "col")
                .agg(F.expr("sum(size * p_good)"), F.expr("sum(size * (1 - p_good))"))
                .collect()
            )
            good_counts = {
                (rule_idx, vote): count for rule_idx, vote, count, _ in expected_counts
            }
            bad_counts = {
                (rule_idx, vote): count for rule_idx, vote, _, count in expected_counts
            }
            class_sizes = [
                sum(counts.values()) / rule_count + _PSEUDO_DOCUMENTS
                for counts in (good_counts, bad_counts)
            ]
            probs = map(
                _estimate_vote_probs,
                (good_counts, bad_counts),
                initial_probs,
                [rule_count] * 2,
            )
            previous, model = model, LabelModel(
                class_sizes[0] / sum(class_sizes), *probs
            )
            param_pairs = zip(
                (previous.prior, *previous.accuracies), (model.prior, *model.accuracies)
            )
            if all(abs(old - new) < tolerance for old, new in param_pairs):
                break
    return model


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, rules: Sequence[QualityRule], threshold: float
) -> DataFrame:
    signals = F.inline(F.array(compute_text_signals(F.col("text"))))
    votes = F.array(*(rule.vote for rule in rules)).cast("array<int>")
    votes_df = materialize(
        docs.select(passthrough.alias("carried"), signals).withColumn("votes", votes)
    )
    model = fit_label_model(votes_df, len(rules))
    return votes_df.withColumns(
        {"p_good": model.posterior(), "base_failed": F.expr(BASE_FAILURE_CONDITION)}
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting them to make duplicates adjacent."""

    def build_ngram(word: Column, start: Column) -> Column:
        return F.concat_ws(
            " ", word, *(words[start + i] for i in range(1, _WINDOW_WORDS))
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous = F.get(sorted_ngrams, index - 1)
            following = F.get(sorted_ngrams, index + 1)
            return (ngram["text"] == previous["text"]) | (
                ngram["text"] == following["text"]
            )

        spans = F.transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda ngram: F.array(*(ngram["start"] + i for i in range(_WINDOW_WORDS))),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda text, start: F.struct(text.alias("text"), start.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            evaluate_once(F.sort_array(indexed_ngrams), count_covered_words)
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    return evaluate_once(F.transform(start_words, build_ngram), count_from_ngrams)


def _has_terminal_punctuation(line: Column) -> Column:
    return F.right(F.rtrim(line), F.lit(2)).rlike(r"""[.!?…。！？"'”»)]\r?\z""")


def _has_no_letter(word: Column) -> Column:
    """Return whether a word has no letters, skipping the regex for the common a-z initial."""
    return ((word < "a") | (word >= "{")) & ~word.rlike(r"\p{L}")


def _count_matches(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(pattern), 0))


def _estimate_vote_probs(
    tally: Mapping[tuple[int, int], float], assumed: Sequence[float], rule_count: int
) -> tuple[tuple[float, ...], ...]:
    """Estimate smoothed vote probabilities from one class's expected counts by rule and vote."""

    def estimate_for_rule(rule_idx: int) -> tuple[float, ...]:
        raw_counts = (tally.get((rule_idx, vote), 0.0) for vote in _VOTES)
        counts = [
            count + _PSEUDO_DOCUMENTS * prior
            for count, prior in zip(raw_counts, assumed)
        ]
        probs = [
            max(count / sum(counts), floor)
            for count, floor in zip(counts, _MIN_VOTE_PROBS)
        ]
        return tuple(prob / sum(probs) for prob in probs)

    return tuple(map(estimate_for_rule, range(rule_count)))
