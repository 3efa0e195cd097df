"""Quality filtering by weak supervision, in built-in functions only.

Each rule votes a text good or bad, or abstains. No labels are needed: expectation-maximisation
(Dawid and Skene, 1979) infers from the rules' agreement how accurate each one is, and a text is
judged by its posterior probability of being good. One unreliable objection no longer removes it.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import array_sum, whole_text
from tidemark.llm.words import WHITESPACE_WORD_PATTERN
from tidemark.sources.scratch import materialize

_log = logging.getLogger(__name__)

GOOD, ABSTAIN, BAD = 1, 0, -1

# The fit reads one row per combination of votes, of which there are at most 3 to this power.
MAX_RULES = 12
_REPEAT_NGRAM_SIZE = 3
# Before seeing data, a rule is taken to be right this often, with the weight of so many votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.75, 4
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-8


@dataclass(frozen=True)
class Rule:
    """Two SQL conditions on the columns of ``measure_texts``. If neither holds, it abstains."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


DEFAULT_RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "letters",
        "n_non_letters > 0.2 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    Rule("plain_words", "n_odd_words > 0.25 * n_words", "n_odd_words < 0.1 * n_words"),
    Rule(
        "short_words",
        "n_short_words < 0.08 * n_words - 2",
        "n_short_words > 0.2 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 4 * n_words AND word_chars < 7 * n_words",
    ),
    Rule("phrases", "n_repeat_words > 0.4 * n_words", "n_repeat_words < 0.2 * n_words"),
    Rule(
        "lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines >= 5 AND n_dup_lines < 0.1 * n_lines",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and how often each rule's vote is right on good and on bad ones."""

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def posterior(self) -> Column:
        """The probability that a measured text is good; ``good_share`` if all rules abstain."""
        log_odds = F.lit(self._prior_log_odds())
        for rule, evidence in zip(self.rules, self._evidence()):
            by_vote = F.lit([evidence[vote] for vote in (BAD, ABSTAIN, GOOD)])
            log_odds += by_vote[rule.vote() - BAD]
        return 1 / (1 + F.exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self) -> list[dict[int, float]]:
        """What each rule's votes add to the log odds. A rule no better than chance adds nothing."""
        return [
            {
                GOOD: max(math.log(on_good / (1 - on_bad)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - on_good) / on_bad), 0.0),
            }
            for on_good, on_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def _improved(self, patterns: list[tuple[list[int], int]]) -> "LabelModel":
        """One step: divide the texts of each pattern between the classes, and recount the votes."""
        evidence, good, bad = self._evidence(), [], []
        for votes, texts in patterns:
            log_odds = self._prior_log_odds() + sum(
                of[vote] for of, vote in zip(evidence, votes)
            )
            good.append(texts / (1 + math.exp(-log_odds)))
            bad.append(texts - good[-1])

        def accuracies(texts: list[float], right: int) -> tuple[float, ...]:
            cast = [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in self.rules]
            for (votes, _), weight in zip(patterns, texts):
                for tally, vote in zip(cast, votes):
                    tally[vote] += weight
            return tuple(
                _smoothed_accuracy(tally[right], tally[-right]) for tally in cast
            )

        share = _smoothed_accuracy(sum(good), sum(bad))
        return LabelModel(
            self.rules, share, accuracies(good, GOOD), accuracies(bad, BAD)
        )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, min_probability: float = 0.5
) -> DataFrame:
    """The columns of ``measure_texts``, each rule's vote in ``votes``, ``p_good`` and ``good``.

    ``good`` says that ``p_good`` reaches ``min_probability``; a tie passes. A null or empty text,
    or any without a word, has ``p_good`` 0. Every row gets a result and counts in the fit, repeated
    or without an id. Other input columns are ignored, and an empty table gives an empty result.
    """
    measures = materialize(compute_text_metrics(docs))
    posterior = fit_label_model(measures, rules).posterior()
    return measures.select(
        "*",
        F.struct(*(rule.vote().alias(rule.name) for rule in rules)).alias("votes"),
        F.when(F.col("n_words") > 0, posterior).otherwise(0.0).alias("p_good"),
    ).withColumn("good", F.col("p_good") >= min_probability)


def fit_label_model(
    measures: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> LabelModel:
    """Estimate the rules' accuracies from all measured texts, in one aggregation.

    Texts with the same votes are interchangeable, so the iterations only need their number. A fit
    that has not settled when they run out is returned with a warning.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"A label model takes 1 to {MAX_RULES} rules.")
    votes = F.array(*(rule.vote() for rule in rules))
    patterns = sorted(measures.groupBy(votes.alias("votes")).count().collect())
    trust = (_PRIOR_ACCURACY,) * len(rules)
    model = LabelModel(tuple(rules), _PRIOR_ACCURACY, trust, trust)
    for _ in range(_MAX_ITERATIONS):
        before = _flatten_parameters(model)
        model = model._improved(patterns)
        if math.dist(before, _flatten_parameters(model)) < _TOLERANCE:
            return model
    _log.warning(
        "The rules' accuracies have not settled in %d iterations.", _MAX_ITERATIONS
    )
    return model


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Per row, ``doc_id`` and counts that are all 0 for a null or empty text. It needs no shuffle.

    Words are separated by ASCII white space. ``word_chars`` counts their code points, and
    ``n_symbols``, ``n_non_letters`` and ``n_capitals`` some of these. ``n_short_words`` have one to
    three letters, and ``n_odd_words`` are anything but letters with ordinary punctuation.
    ``n_lines`` have a word, and ``n_dup_lines`` of them equal an earlier one. ``n_repeat_words``
    lie in a run of three words that occurs more than once.
    """

    def matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def newly_covered(start: Column, number: Column) -> Column:
        return F.least(start - F.get("repeats", number - 1), F.lit(_REPEAT_NGRAM_SIZE))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length("spaced") - F.size("words"),
        "n_symbols": matches("unusual", r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": array_sum(F.transform("repeats", newly_covered)),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_short_words": matches("spaced", r" \p{L}{1,3}+(?![^ ])"),
        "n_odd_words": matches(
            "spaced", r""" (?!["(]?[\p{L}\p{M}'-]++[")]?[.,;:!?]?"?(?![^ ]))"""
        ),
        "n_non_letters": matches("unusual", r"[^\p{L}\p{M}]"),
        "n_capitals": matches("unusual", r"\p{Lu}"),
    }
    parts = docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id",
        F.regexp_extract_all("text", F.lit(WHITESPACE_WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split("text", "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
        ).alias("lines"),
        F.regexp_replace("text", r"[\p{Ll}\s]++", "").alias("unusual"),
    )
    return (
        _with_repeated_ngrams(parts)
        .withColumn("spaced", F.concat_ws(" ", F.lit(""), "words"))
        .select(
            "doc_id",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def _with_repeated_ngrams(parts: DataFrame) -> DataFrame:
    """Add ``repeats``: the sorted starts of the runs of ``words`` that occur more than once.

    Sorting numbers that hold a run's hash above its start rules out most runs cheaply; the others
    are sorted by their words. Every step names the array before it more than once, which keeps the
    optimizer from computing that array again for each element.
    """

    def run_at(start: Column) -> list[Column]:
        return [F.col("words")[start + step] for step in range(_REPEAT_NGRAM_SIZE)]

    def packed(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*run_at(start)).cast("bigint"), 32) + start

    def spelled_out(number: Column) -> Column:
        start = number.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *run_at(start)).alias("phrase"), start.alias("start")
        )

    def with_equal_neighbour(name: str, part: Callable[[Column], Column]) -> Column:
        return F.filter(
            name,
            lambda own, rank: part(own).isin(
                *(part(F.get(name, rank + side)) for side in (-1, 1))
            ),
        )

    first_words = F.slice(
        "words", 1, F.greatest(F.size("words") - _REPEAT_NGRAM_SIZE + 1, F.lit(0))
    )
    suspects = with_equal_neighbour("hashed", lambda number: F.shiftright(number, 32))
    repeated = with_equal_neighbour("runs", lambda run: run.phrase)
    return (
        parts.withColumn("hashed", F.sort_array(F.transform(first_words, packed)))
        .withColumn("runs", F.sort_array(F.transform(suspects, spelled_out)))
        .withColumn("repeats", F.sort_array(repeated.start))
    )


def _smoothed_accuracy(right: float, wrong: float) -> float:
    return (right + _PRIOR_ACCURACY * _PRIOR_VOTES) / (right + wrong + _PRIOR_VOTES)


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return (model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad)
