"""Filter URLs with a host and path allow/block list, falling back to mined association rules."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    arrays_overlap,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from carestrata.llm.rows import pack_row, unpack_rows
from carestrata.operators.keyed import first_per_key, lookup
from carestrata.session import get_task_count
from carestrata.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    materialized,
)

ALLOW, BLOCK = "allow", "block"

_RULE_SCHEMA = "tokens array<string>, rarest string, verdict string, support double, confidence double"
_MAX_BROADCAST_RULES = 100_000
# Longer alphanumeric runs are split into multiple tokens, which bounds the size of a rule.
_WORD = r"[\p{L}\p{N}]{1,40}"
_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``).

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct host, path and query tokens, prefixed by component, e.g. ``path:shop``."""

    def tokenize(group: int, name: str) -> Column:
        words = regexp_extract_all(lower(_part(url, group)), lit(_WORD), 0)
        return transform(
            array_distinct(words), lambda word: concat(lit(f"{name}:"), word)
        )

    return concat(tokenize(1, "host"), tokenize(2, "path"), tokenize(3, "query"))


def _part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS, group), lit(""))


def listed_verdicts(urls: DataFrame, filter_list: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that matches a list entry, with its ``rule`` and ``verdict``.

    An entry (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is
    a prefix of the URL's path. The longest entry takes precedence, with ties broken by block over
    allow, then by the longer host. Entries with a null are ignored. The list may be of any size.
    """
    entries = filter_list.select(
        col("host").alias("domain"), col("path").alias("prefix"), "verdict"
    )
    entries = entries.dropna().withColumn("rule", concat("domain", "prefix"))
    max_depth = entries.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    url = col("url")
    parsed = urls.select(url, url_host(url).alias("host"), url_path(url).alias("path"))
    url_domains = parsed.select(
        "url", "path", explode(array_distinct(domains)).alias("domain")
    )
    matches = url_domains.join(entries, "domain").where(startswith("path", "prefix"))
    precedence = [
        length("rule").desc(),
        col("verdict") != BLOCK,
        length("domain").desc(),
    ]
    return first_per_key(matches, ["url"], precedence).select("url", "rule", "verdict")


@materialized
def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_count: int = 10,
    max_rule_tokens: int = 3,
    mined_tokens: int = 10,
) -> DataFrame:
    """Mine association rules (``tokens`` => ``verdict``) from rows of ``url`` and ``verdict``.

    A rule must hold for at least ``min_count`` rows, ``min_support`` of all rows, and
    ``min_confidence`` of the rows containing its tokens. Returns every such rule with up to
    ``max_rule_tokens`` tokens, with ``support`` and ``confidence`` computed over all tokens of all
    rows.

    FP-growth enumerates every subset of a frequent itemset, so it only runs on URLs with at most
    ``mined_tokens`` frequent tokens. Itemsets in longer URLs are counted level by level. This
    threshold only divides the work between the two methods and does not affect the result.

    Rows with a verdict other than allow or block are ignored. Duplicate rows are each counted.
    """
    examples, total_rows = materialize_with_metric(
        labelled.where(col("verdict").isin(ALLOW, BLOCK))
        .groupBy("url", col("verdict").alias("label"))
        .agg(count("*").alias("rows")),
        F.sum("rows"),
    )
    min_rows = max(min_count, min_support * (total_rows or 0), 1)
    if (total_rows or 0) < min_rows:
        return labelled.sparkSession.createDataFrame([], _RULE_SCHEMA)

    example_tokens = examples.select(
        "*", explode(url_tokens(col("url"))).alias("token")
    )
    frequent_tokens = materialize(
        example_tokens.groupBy("token")
        .agg(F.sum("rows").alias("uses"), *_verdict_counts())
        .where(greatest(ALLOW, BLOCK) >= min_rows)
        .select("token", "uses")
    )
    is_long = size("items") > mined_tokens
    baskets, (num_short_rows, has_long_baskets) = materialize_with_metric(
        lookup(example_tokens, frequent_tokens, ["token"], "inner")
        .groupBy("url", "label", "rows")
        .agg(sort_array(collect_list(struct("uses", "token")))["token"].alias("items")),
        struct(F.sum(when(~is_long, col("rows"))), bool_or(is_long)),
    )
    rules = labelled.sparkSession.createDataFrame([], _RULE_SCHEMA)
    if has_long_baskets:
        rules_by_level = _mine_rules_by_level(
            baskets.withColumn("long", is_long), min_rows, max_rule_tokens
        )
        rules = reduce(DataFrame.unionByName, rules_by_level, rules)
    if (num_short_rows or 0) >= min_rows:
        # An itemset that occurs in no long URL gets all of its support from the short ones.
        candidates = _mine_fp_growth_rules(
            baskets.where(~is_long), (min_rows - 0.5) / num_short_rows
        )
        candidates = candidates.where(size("tokens") <= max_rule_tokens)
        if has_long_baskets:
            candidates = candidates.join(rules, ["tokens", "verdict"], "left_anti")
        rules = rules.unionByName(
            _compute_rule_metrics(candidates, frequent_tokens, examples)
        )
    strong_rules = rules.where(
        (col("support") >= min_rows) & (col("confidence") >= min_confidence)
    )
    return strong_rules.withColumn("support", col("support") / total_rows)


def _verdict_counts() -> list[Column]:
    """Return ``allow`` and ``block`` aggregates that sum ``rows`` for each ``label``."""
    return [
        F.sum(when(col("label") == verdict, col("rows")).otherwise(0)).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]


def _mine_rules_by_level(
    baskets: DataFrame, min_rows: float, max_rule_tokens: int
) -> Iterator[DataFrame]:
    """Yield, by itemset size, rules that occur in a ``long`` basket and meet ``min_rows`` support.

    Each itemset extends a prefix (``stem``) with one later ``token`` from ``items``, which is
    sorted rarest first. Itemsets are counted over all baskets, and only those that pass pruning
    become prefixes for the next level.
    """
    prefixes = (
        baskets.groupBy("items", "long")
        .agg(*_verdict_counts())
        .withColumn("stem", array().cast("array<string>"))
    )
    tokens = array_append("stem", col("token"))
    num_partitions = get_task_count(baskets.sparkSession)
    counts_by_verdict = create_map(lit(ALLOW), col(ALLOW), lit(BLOCK), col(BLOCK))
    for itemset_size in range(1, max_rule_tokens + 1):
        prefixes = prefixes.repartition(num_partitions, xxhash64("stem", "items"))
        frequent_itemsets, num_itemsets = materialize_with_count(
            prefixes.withColumn("token", explode("items"))
            .groupBy("stem", "token")
            .agg(
                bool_or("long").alias("long"),
                *(F.sum(v).alias(v) for v in (ALLOW, BLOCK)),
            )
            .where(col("long") & (greatest(ALLOW, BLOCK) >= min_rows))
        )
        if not num_itemsets:
            return
        candidates = frequent_itemsets.select(
            "*", explode(counts_by_verdict).alias("verdict", "support")
        )
        yield candidates.where(col("support") >= min_rows).select(
            sort_array(tokens).alias("tokens"),
            get(tokens, 0).alias("rarest"),
            "verdict",
            "support",
            (col("support") / (col(ALLOW) + col(BLOCK))).alias("confidence"),
        )
        if itemset_size > 1:
            extensions = frequent_itemsets.groupBy("stem").agg(
                collect_list("token").alias("fitting")
            )
            prefixes = lookup(prefixes, extensions, ["stem"], "inner")
            prefixes = prefixes.withColumn("items", array_intersect("items", "fitting"))
        remaining_items = F.slice("items", col("place") + 2, size("items"))
        prefixes = (
            prefixes.select("*", posexplode("items").alias("place", "token"))
            .where(col("place") + 1 < size("items"))
            .select(
                tokens.alias("stem"),
                remaining_items.alias("items"),
                "long",
                ALLOW,
                BLOCK,
            )
        )


def _mine_fp_growth_rules(baskets: DataFrame, min_support: float) -> DataFrame:
    """Run FP-growth and return the (``tokens``, ``verdict``) pairs that meet ``min_support``."""
    transactions = _replicate_rows(baskets).select(
        array_append("items", col("label")).alias("items")
    )
    itemsets = FPGrowth(minSupport=min_support).fit(transactions).freqItemsets
    verdicts = array(lit(ALLOW), lit(BLOCK))
    return itemsets.where(arrays_overlap("items", verdicts)).select(
        sort_array(array_except("items", verdicts)).alias("tokens"),
        array_min(array_intersect("items", verdicts)).alias("verdict"),
    )


def _compute_rule_metrics(
    candidates: DataFrame, frequent_tokens: DataFrame, examples: DataFrame
) -> DataFrame:
    """Compute each rule's ``rarest`` token, ``support`` (as a row count) and ``confidence``."""
    indexed_rules = materialize(
        candidates.withColumn("token", explode("tokens"))
        .join(frequent_tokens, "token")
        .groupBy("tokens", "verdict")
        .agg(F.min(struct("uses", "token"))["token"].alias("rarest"))
    )
    support_count = F.sum(when(col("label") == col("verdict"), col("rows")))
    return (
        _match_rules(examples, indexed_rules)
        .groupBy("tokens", "rarest", "verdict")
        .agg(
            support_count.alias("support"),
            (support_count / F.sum("rows")).alias("confidence"),
        )
    )


def _replicate_rows(df: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Replicate each row by its ``rows`` count, exploding at most ``chunk_size`` copies at a time."""
    chunks = df.withColumn("made", explode(sequence(lit(1), "rows", lit(chunk_size))))
    chunk_end = least("rows", col("made") + chunk_size - 1)
    return chunks.repartition("url", "made").withColumn(
        "copy", explode(sequence("made", chunk_end))
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens all occur in its ``url``.

    The rules form an inverted index keyed by their rarest token, so a URL is only compared with
    likely matches rather than every rule containing a common token such as ``host:com``.
    """
    num_rules, max_rule_tokens = rules.agg(count("*"), F.max(size("tokens"))).first()
    rule_index = broadcast(rules) if num_rules <= _MAX_BROADCAST_RULES else rules
    # URLs are short, so Spark's default partitioning would give each task too many rows to match.
    repartitioned = urls.repartition(get_task_count(urls.sparkSession), xxhash64("url"))
    tokenized = repartitioned.withColumn("held", url_tokens(col("url")))
    matches = tokenized.withColumn("rarest", explode_outer("held")).join(
        rule_index, "rarest"
    )
    for i in range(max_rule_tokens or 0):
        matches = matches.where(
            array_contains("held", coalesce(get("tokens", i), "rarest"))
        )
    return matches.drop("held")


def classify_urls(
    pages: DataFrame, filter_list: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add a ``verdict`` to every input row based on its ``url``.

    A match in ``filter_list`` (see ``listed_verdicts``) takes precedence and is reported in
    ``rule``. Otherwise, the matching rule from ``mine_rules`` with the highest confidence, then
    support, applies. It is reported in ``mined_rule`` and ``confidence`` even if the list overrides
    it. Unmatched URLs are allowed, as are null URLs and those without ``://``. These columns, plus
    ``host`` and ``path``, overwrite input columns of the same name.
    """
    rows = pages.select(pack_row(), coalesce("url", lit("")).alias("url"))
    urls = rows.select("url")
    precedence = [
        desc("confidence"),
        desc("support"),
        size("tokens"),
        "tokens",
        "verdict",
    ]
    mined_verdicts = first_per_key(
        _match_rules(urls.distinct(), mined_rules), ["url"], precedence
    ).select(
        "url",
        array_join("tokens", " & ").alias("mined_rule"),
        col("verdict").alias("mined_verdict"),
        "confidence",
    )
    verdicts = listed_verdicts(urls, filter_list).join(mined_verdicts, "url", "full")
    return unpack_rows(
        lookup(rows, verdicts, ["url"]),
        host=url_host(col("url")),
        path=url_path(col("url")),
        rule=col("rule"),
        verdict=coalesce("verdict", "mined_verdict", lit(ALLOW)),
        mined_rule=concat("mined_rule", lit(" => "), "mined_verdict"),
        confidence=col("confidence"),
    )
