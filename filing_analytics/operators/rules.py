"""Rule-based table classification by vocabulary overlap.

A token bag is scored against a vocabulary with

* ``n`` - the number of tokens in the bag,
* ``k`` - the number of equal (token occurrence, vocabulary row) pairs, so a
  term listed twice counts twice and ``k / n`` may exceed 1,
* ``d`` - the number of distinct tokens with a match,

and the candidate product names of a table are its distinct tokens outside
the vocabulary and a stop list, in order of first occurrence.

Vocabularies and stop lists are small, caller-supplied lists: they are
joined to the exploded tokens as a broadcast after a row-count check, so the
bags are never shuffled for the match; a single aggregation per table then
folds the matches back (map-side partial aggregation keeps that shuffle at
one row per table).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filing_analytics.session import bounded_broadcast, checkpoint_root

MAIN_BUSINESS = "主营构成表"

# Labels of the three statement rules.
STATEMENT_LABELS = {
    "balance_sheet": "资产负债表",
    "income_statement": "利润表",
    "cash_flow": "现金流量表",
}

VOCABULARIES = ("balance_sheet", "income_statement", "cash_flow", "general", "bank", "securities")

# Characters removed from product names after classification ('五' is kept).
PRODUCT_NOISE = "[一二三四六—]"


@dataclass(frozen=True)
class StatementRule:
    """Strict thresholds of a statement rule: ratio > min_ratio, k > min_k, n < max_n."""
    vocabulary: str
    label: str
    min_ratio: float
    min_k: int
    max_n: int


STATEMENT_RULES = (
    StatementRule("balance_sheet", STATEMENT_LABELS["balance_sheet"], 0.93, 20, 55),
    StatementRule("income_statement", STATEMENT_LABELS["income_statement"], 0.88, 15, 50),
    StatementRule("cash_flow", STATEMENT_LABELS["cash_flow"], 0.85, 15, 50),
)


@dataclass(frozen=True)
class GeneralRule:
    """Main-business rule of ordinary companies (all comparisons strict)."""
    min_ratio: float = 0.75
    min_k: int = 19
    max_k: int = 39
    min_n: int = 7
    min_r: int = 1


@dataclass(frozen=True)
class BankRule:
    """Main-business rule of banks (all comparisons strict)."""
    min_k: int = 10
    min_ratio: float = 0.55
    min_d: int = 2
    min_n: int = 3
    max_r: int = 25


@dataclass(frozen=True)
class SecuritiesRule:
    """Main-business rule of securities firms: min_d < d < max_d."""
    min_d: int = 2
    max_d: int = 8


def term_counts(term_lists: DataFrame, names: Sequence[str], trim: bool = True) -> DataFrame:
    """``(name, term, occurrences)`` of the named lists; repeats are counted."""
    term = F.trim("term") if trim else F.col("term")
    return (term_lists.where(F.col("name").isin(list(names)))
            .select("name", term.alias("term"))
            .groupBy("name", "term").agg(F.count(F.lit(1)).alias("occurrences")))


def load_term_lists(term_lists: DataFrame) -> DataFrame:
    """Named term lists, trimmed, empty terms dropped, with how often each is listed."""
    return (term_lists.select("name", F.trim("term").alias("term"))
            .where(F.col("term") != "")
            .groupBy("name", "term").agg(F.count(F.lit(1)).alias("occurrences")))


def _ordered_distinct(pairs: Column) -> Column:
    # collect_list of (pos, token) structs -> distinct tokens in first-seen order
    return F.array_distinct(F.transform(F.array_sort(pairs), lambda x: x["token"]))


def _exploded(bags: DataFrame, trim: bool) -> DataFrame:
    rows = bags.select("table_id", "n", F.posexplode_outer("tokens").alias("pos", "token"))
    key = F.trim("token") if trim else F.col("token")
    return rows.withColumn("key", key)


def score_overlap(bags: DataFrame, term_lists: DataFrame,
                  vocabularies: Sequence[str] = VOCABULARIES, trim: bool = True) -> DataFrame:
    """One row per table and vocabulary: n, k, d, ratio and the matched tokens.

    ``bags`` has ``table_id``, ``tokens`` and ``n``. An empty bag gets k = d = 0
    and a null ratio.
    """
    counts = term_counts(term_lists, vocabularies, trim).groupBy(F.col("term").alias("key")).agg(
        *[F.sum(F.when(F.col("name") == v, F.col("occurrences"))).alias(f"occ_{i}") for i, v in enumerate(vocabularies)])
    joined = _exploded(bags, trim).join(bounded_broadcast(counts), "key", "left")
    scores = []
    for i, v in enumerate(vocabularies):
        occ = F.col(f"occ_{i}")
        scores.append(F.struct(F.lit(v).alias("name"), F.sum(F.coalesce(occ, F.lit(0))).cast("bigint").alias("k"),
                               F.collect_list(F.when(occ.isNotNull(), F.struct("pos", "token"))).alias("found")))
    agg = joined.groupBy("table_id", "n").agg(F.array(*scores).alias("scores")).select("table_id", "n", F.inline("scores"))
    matched = _ordered_distinct(F.col("found"))
    return agg.select("table_id", "name", F.col("n").cast("int").alias("n"), "k",
                      F.size(matched).cast("int").alias("d"),
                      F.try_divide(F.col("k").cast("double"), F.col("n").cast("double")).alias("ratio"),
                      matched.alias("matched"))


@dataclass(frozen=True)
class RuleInputs:
    """Lists one rule reads: the vocabulary it counts and the lists removed from its residual."""
    name: str
    vocabulary: str | None
    excluded: tuple[str, ...] = ()


def _term_attributes(term_lists: DataFrame, specs: Sequence[RuleInputs], trim: bool) -> DataFrame:
    """One row per term: per rule, how often the vocabulary lists it and whether it is excluded."""
    term = F.trim("term") if trim else F.col("term")
    names = {n for s in specs for n in ((s.vocabulary,) if s.vocabulary else ()) + s.excluded}
    rows = term_lists.where(F.col("name").isin(sorted(names))).select("name", term.alias("key"))
    aggs = []
    for s in specs:
        aggs.append(F.sum(F.when(F.col("name") == F.lit(s.vocabulary), 1)).cast("bigint").alias(f"occ_{s.name}")
                    if s.vocabulary else F.lit(None).cast("bigint").alias(f"occ_{s.name}"))
        aggs.append(F.max(F.col("name").isin(list(s.excluded))).alias(f"ex_{s.name}")
                    if s.excluded else F.lit(None).cast("boolean").alias(f"ex_{s.name}"))
    return rows.groupBy("key").agg(*aggs)


def multi_rule_features(bags: DataFrame, term_lists: DataFrame, specs: Sequence[RuleInputs],
                        trim: bool = True) -> DataFrame:
    """Features of several rules in one pass over the exploded tokens.

    Per table and rule ``s``: ``k_s``, ``d_s``, ``ratio_s``, ``matched_s``,
    ``residual_s``, ``r_s``, plus the shared ``n``. The term attributes of all
    rules form one small table joined once (broadcast after a size check), and
    one aggregation per table folds every rule's counts and lists.
    """
    attrs = bounded_broadcast(_term_attributes(term_lists, specs, trim))
    rows = _exploded(bags, trim).join(attrs, "key", "left")
    aggs = []
    for s in specs:
        occ, ex = F.col(f"occ_{s.name}"), F.col(f"ex_{s.name}")
        aggs += [F.sum(F.coalesce(occ, F.lit(0))).cast("bigint").alias(f"k_{s.name}"),
                 F.collect_list(F.when(occ.isNotNull(), F.struct("pos", "token"))).alias(f"_m_{s.name}"),
                 F.collect_list(F.when(F.col("token").isNotNull() & ~F.coalesce(ex, F.lit(False)),
                                       F.struct("pos", "token"))).alias(f"_r_{s.name}")]
    agg = rows.groupBy("table_id", "n").agg(*aggs)
    cols = ["table_id", F.col("n").cast("int").alias("n")]
    for s in specs:
        matched = _ordered_distinct(F.col(f"_m_{s.name}"))
        residual = _ordered_distinct(F.col(f"_r_{s.name}"))
        cols += [F.col(f"k_{s.name}"), F.size(matched).cast("int").alias(f"d_{s.name}"),
                 F.try_divide(F.col(f"k_{s.name}").cast("double"), F.col("n").cast("double")).alias(f"ratio_{s.name}"),
                 matched.alias(f"matched_{s.name}"), residual.alias(f"residual_{s.name}"),
                 F.size(residual).cast("int").alias(f"r_{s.name}")]
    return agg.select(*cols)


def _single(features: DataFrame, name: str) -> DataFrame:
    return features.select("table_id", "n", *[F.col(f"{c}_{name}").alias(c)
                                              for c in ("k", "d", "ratio", "matched", "residual", "r")])


def rule_features(bags: DataFrame, term_lists: DataFrame, vocabulary: str | None,
                  excluded: Sequence[str] = (), trim: bool = True) -> DataFrame:
    """Per table: n, k, d, ratio, matched tokens, and residual tokens with r, for one rule."""
    spec = RuleInputs("rule", vocabulary, tuple(excluded))
    return _single(multi_rule_features(bags, term_lists, [spec], trim), "rule")


def residual_terms(bags: DataFrame, term_lists: DataFrame,
                   lists: Sequence[str] = ("general", "stop_general")) -> DataFrame:
    """Distinct tokens in none of the named lists, in first-seen order."""
    feats = rule_features(bags, term_lists, None, tuple(lists))
    return feats.select("table_id", "residual", "r")


def clean_products(products: Column) -> Column:
    """Delete 一二三四六 and — from names; drop empty or purely numeric ones; distinct."""
    cleaned = F.transform(products, lambda p: F.regexp_replace(p, PRODUCT_NOISE, ""))
    kept = F.filter(cleaned, lambda p: (p != F.lit("")) & ~p.rlike(r"^[0-9]+$"))
    return F.array_distinct(kept)


GENERAL_INPUTS = RuleInputs("general", "general", ("general", "stop_general"))
BANK_INPUTS = RuleInputs("bank", "bank", ("stop_bank",))
SECURITIES_INPUTS = RuleInputs("securities", "securities", ())


def _general(f: DataFrame, rule: GeneralRule) -> DataFrame:
    accepted = f.where((F.col("ratio") > rule.min_ratio) & (F.col("k") > rule.min_k)
                       & (F.col("k") < rule.max_k) & (F.col("n") > rule.min_n)
                       & (F.col("r") > rule.min_r))
    return accepted.select("table_id", F.lit(MAIN_BUSINESS).alias("label"),
                           clean_products(F.col("residual")).alias("products")).distinct()


def _bank(f: DataFrame, rule: BankRule) -> DataFrame:
    accepted = f.where((F.col("k") > rule.min_k) & (F.col("ratio") > rule.min_ratio)
                       & (F.col("d") > rule.min_d) & (F.col("n") > rule.min_n)
                       & (F.col("r") < rule.max_r))
    return accepted.select("table_id", F.lit(MAIN_BUSINESS).alias("label"), F.col("residual").alias("products"))


def _securities(f: DataFrame, rule: SecuritiesRule) -> DataFrame:
    accepted = f.where((F.col("d") > rule.min_d) & (F.col("d") < rule.max_d))
    return accepted.select("table_id", F.lit(MAIN_BUSINESS).alias("label"), F.col("matched").alias("products"))


def classify_general(bags: DataFrame, term_lists: DataFrame, rule: GeneralRule = GeneralRule(),
                     inputs: RuleInputs = GENERAL_INPUTS) -> DataFrame:
    """Main-business tables of ordinary companies with their cleaned product names."""
    return _general(_single(multi_rule_features(bags, term_lists, [inputs]), inputs.name), rule)


def classify_bank(bags: DataFrame, term_lists: DataFrame, rule: BankRule = BankRule(),
                  inputs: RuleInputs = BANK_INPUTS) -> DataFrame:
    """Main-business tables of banks; products are the tokens left after the stop list."""
    return _bank(_single(multi_rule_features(bags, term_lists, [inputs]), inputs.name), rule)


def classify_securities(bags: DataFrame, term_lists: DataFrame, rule: SecuritiesRule = SecuritiesRule(),
                        inputs: RuleInputs = SECURITIES_INPUTS) -> DataFrame:
    """Main-business tables of securities firms; products are the matched terms."""
    return _securities(_single(multi_rule_features(bags, term_lists, [inputs]), inputs.name), rule)


def classify_main_business(bags: DataFrame, term_lists: DataFrame) -> DataFrame:
    """The general, bank and securities rules scored in one pass, as one distinct union."""
    checkpoint_root(bags.sparkSession)
    f = multi_rule_features(bags, term_lists, [GENERAL_INPUTS, BANK_INPUTS, SECURITIES_INPUTS]).persist()
    try:
        parts = [_general(_single(f, "general"), GeneralRule()), _bank(_single(f, "bank"), BankRule()),
                 _securities(_single(f, "securities"), SecuritiesRule())]
        out = union_classifications(*parts)
        return out.checkpoint(eager=True)
    finally:
        f.unpersist()


def classify_statements(bags: DataFrame, term_lists: DataFrame,
                        rules: Sequence[StatementRule] = STATEMENT_RULES) -> DataFrame:
    """Statement labels by untrimmed overlap; a table may get several labels."""
    scores = score_overlap(bags, term_lists, [r.vocabulary for r in rules], trim=False)
    accept = F.lit(False)
    label = F.lit(None).cast("string")
    for r in rules:
        this = ((F.col("name") == r.vocabulary) & (F.col("ratio") > r.min_ratio)
                & (F.col("k") > r.min_k) & (F.col("n") < r.max_n))
        accept = accept | this
        label = F.when(F.col("name") == r.vocabulary, F.lit(r.label)).otherwise(label)
    return (scores.where(accept & (F.col("n") > 0))
            .select("table_id", label.alias("label"), "n", "k", "ratio"))


def union_classifications(general: DataFrame, bank: DataFrame, securities: DataFrame) -> DataFrame:
    """Bag union of the three main-business rules, tagged with the rule, then distinct."""
    tagged = [df.select("table_id", F.lit(rule).alias("rule"), "label", "products")
              for rule, df in (("general", general), ("bank", bank), ("securities", securities))]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out.distinct()
