"""Rule-based quality filtering with failures stored as bitmasks.

The corpus is scanned once to build a ledger: a table of each document's measurements and a bitmask
of its failed rules. Applying policies, comparing policy versions and running ablations are then
bitwise operations on the ledger and never reread the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
    when,
    zeroifnull,
)

from spanloom.llm.common.documents import long_id, deduplicate_by_id, text_bytes
from spanloom.llm.common.staging import stage
from spanloom.llm.common.tasks import map_tasks, rebatch_by_size
from spanloom.llm.measurements import MEASUREMENTS, measure
from spanloom.operators.in_task import Batches, Columns
from spanloom.operators.skew import broadcast_if_small


@dataclass(frozen=True)
class Rule:
    """A quality rule that a document fails when its measurements match the SQL ``condition``.

    Stored ledgers depend on ``bit`` (0 to 62), so assign a new bit when changing a rule.
    """

    bit: int
    name: str
    condition: str


TOO_SHORT = Rule(0, "too_short", "n_words < 50")
REPETITIVE = Rule(1, "repetitive", "100 * n_repeat_words > 50 * n_words")
SYMBOL_HEAVY = Rule(2, "symbol_heavy", "100 * n_symbols > 25 * n_words")
UPPERCASE_HEAVY = Rule(3, "shouting", "100 * n_upper > 60 * n_letters")
FEW_LETTERS = Rule(4, "few_letters", "100 * n_letters < 50 * word_chars")
REPEATED_LINES = Rule(5, "repeated_lines", "100 * dup_line_bytes > 30 * n_bytes")
ODD_WORD_LENGTH = Rule(
    6, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
)
DIGIT_HEAVY = Rule(7, "digit_heavy", "100 * n_digits > 25 * word_chars")
BULLET_LIST = Rule(8, "bullet_list", "100 * n_bullet_lines > 90 * n_lines")
ELLIPSIS_HEAVY = Rule(9, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines")

BASE_RULES = (TOO_SHORT, REPETITIVE)
_JUNK_RULES = (SYMBOL_HEAVY, UPPERCASE_HEAVY, FEW_LETTERS, REPEATED_LINES)
_STYLE_RULES = (ODD_WORD_LENGTH, DIGIT_HEAVY, BULLET_LIST, ELLIPSIS_HEAVY)
RULES = BASE_RULES + _JUNK_RULES + _STYLE_RULES


@dataclass(frozen=True)
class Policy:
    """Keep documents that fail no ``required`` rule and at most ``tolerated`` ``advisory`` ones."""

    version: str
    required: tuple[Rule, ...]
    advisory: tuple[Rule, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        n_warnings = bit_count(failures.bitwiseAND(rules_to_bitmask(self.advisory)))
        return ~fails_any(failures, self.required) & (n_warnings <= self.tolerated)


BASE_POLICY = Policy("base-1", BASE_RULES)
STANDARD_POLICY = Policy(
    "standard-1", BASE_RULES + _JUNK_RULES, _STYLE_RULES, tolerated=1
)
STRICT_POLICY = Policy("strict-1", RULES)


def rules_to_bitmask(rules: Iterable[Rule]) -> int:
    return sum({1 << rule.bit for rule in rules})


def fails_any(failures: Column, rules: Iterable[Rule]) -> Column:
    return failures.bitwiseAND(rules_to_bitmask(rules)) != 0


def write_ledger(
    documents: DataFrame, path: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write and return each row's ``doc_id``, measurements and ``failures`` bitmask.

    ``path`` must not already exist and defaults to a new directory under ``spark.checkpoint.dir``.
    Null texts are treated as empty, so they fail as too short. Duplicate rows and rows with null
    ids are included, extra columns are ignored, and empty input produces an empty ledger.
    """
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")

    def measure_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in rebatch_by_size(batches):
            yield {"doc_id": chunk["doc_id"], **measure(chunk["text"])}

    schema = ", ".join(f"{name} long" for name in ("doc_id", *MEASUREMENTS))
    failure_bits = (
        shiftleft(expr(rule.condition).cast("long"), rule.bit) for rule in rules
    )
    ledger = map_tasks(
        documents.select(long_id(), text_bytes()), measure_batches, schema
    ).withColumn("failures", sum(map(zeroifnull, failure_bits), lit(0).cast("long")))
    return stage(ledger, path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy`` version to each ledger row."""
    return ledger.withColumns(
        {"kept": policy.keeps(col("failures")), "policy": lit(policy.version)}
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the documents that pass the policy, preserving all columns.

    Null and empty texts fail as too short. Ids are handled as in :func:`deduplicate_by_id`.
    """
    documents = deduplicate_by_id(documents)
    ledger = write_ledger(
        documents, rules=list(dict.fromkeys(policy.required + policy.advisory))
    )
    rejected = broadcast_if_small(
        apply_policy(ledger, policy).filter("NOT kept").select("doc_id")
    )
    return documents.join(
        rejected, documents["doc_id"] == rejected["doc_id"], "left_anti"
    )


def ablate_rules(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """For each policy rule, count the documents that fail it and those recovered by removing it.

    ``co_failures`` is the bitmask of rules that fail together with it at least once, and
    ``implied`` is the bitmask of those that always do. Both are null if no document fails the rule.
    An empty ledger returns an empty result.
    """
    rules = array(
        *(
            struct(
                lit(rule.name).alias("rule"),
                lit(1 << rule.bit).cast("long").alias("bit"),
            )
            for rule in dict.fromkeys(policy.required + policy.advisory)
        )
    )
    failures = col("failures")
    fails_rule = failures.bitwiseAND(col("bit")) != 0
    other_failures = failures.bitwiseAND(bitwise_not("bit"))
    is_recovered = ~policy.keeps(failures) & policy.keeps(other_failures)
    return (
        _aggregate_by_failure_mask(ledger)
        .select("*", inline(rules))
        .groupBy("rule")
        .agg(
            _sum_if("n_documents", fails_rule).alias("failing_documents"),
            _sum_if("n_documents", is_recovered).alias("saved_documents"),
            _sum_if("n_words", is_recovered).alias("saved_words"),
            bit_or(when(fails_rule, other_failures)).alias("co_failures"),
            bit_and(when(fails_rule, other_failures)).alias("implied"),
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words for each combination of two policies' keep/reject decisions."""
    failures = col("failures")
    return (
        _aggregate_by_failure_mask(ledger)
        .groupBy(
            old.keeps(failures).alias("kept_by_old"),
            new.keeps(failures).alias("kept_by_new"),
        )
        .agg(
            F.sum("n_documents").alias("n_documents"), F.sum("n_words").alias("n_words")
        )
    )


def _aggregate_by_failure_mask(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failures").agg(
        count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))
