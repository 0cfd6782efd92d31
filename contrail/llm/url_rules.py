"""Allow or block web addresses by fixed rules, and by rules mined from labelled addresses.

A fixed rule names a host, with all its subdomains, and the beginning of a
path; the longest fitting rule decides. Where none fits, association rules
decide: FP-growth finds the combinations of address tokens that mostly occur
in blocked addresses. The rules are a table with a row for each of their
tokens. Addresses join it by token, and a rule holds for an address whose
tokens reach it as often as it has tokens.

NULL addresses and addresses without `://` have an empty host and path.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.sizes import sized
from contrail.workspace import write_stage

# (host and beginning of the path, verdict)
SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# A mined rule needs this share of the labelled addresses that it fits blocked ...
MIN_CONFIDENCE = 0.5
# ... and this many blocked ones, however many labels there are.
MIN_EXAMPLES = 20
BLOCKED = "label=block"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """The table with host (A-Z in lower case) and path of its addresses."""
    start = F.instr(F.col(url), "://")
    rest = F.when(start > 0, F.substring(F.col(url), start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return pages.withColumns({
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })


def fixed_rule(rules=SITE_RULES) -> Column:
    """The longest rule that fits host and path, or NULL."""
    fitting = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fitting.append(F.when(on_host & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def url_tokens() -> Column:
    """Distinct parts of host and path; numbers, which name single pages, are left out."""
    host = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    path = F.transform(F.split("path", r"[/._-]+"), lambda x: F.concat(F.lit("path:"), x))
    parts = F.array_distinct(F.concat(host, path))
    return F.filter(parts, lambda x: ~x.rlike(r":[0-9]*$"))


def mine_block_rules(
    labelled: DataFrame, min_examples: int = MIN_EXAMPLES, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Token combinations that mark blocked addresses: rule, token, and size, the rule's number of tokens.

    `labelled` has host, path and blocked (boolean). Tokens that make a rule by
    themselves are in no longer rule.
    """
    # The ids must stay the same when a task is repeated, so they are stored.
    baskets, _ = write_stage(
        labelled.where("blocked IS NOT NULL").select(F.monotonically_increasing_id().alias("id"), "blocked", url_tokens().alias("token")),
        "labelled-addresses",
    )
    tokens = baskets.withColumn("token", F.explode("token"))
    counts = tokens.groupBy("token").agg(F.count_if("blocked").alias("bad"), F.count("*").alias("n"))
    # Rarer tokens can be in no rule.
    known, _ = write_stage(
        counts.where(F.col("bad") >= min_examples).select("token", (F.col("bad") >= min_confidence * F.col("n")).alias("alone")),
        "address-tokens",
    )
    single = known.where("alone").select(F.col("token").alias("rule"), "token", F.lit(1).alias("size"))

    rest = tokens.join(sized(known.where("NOT alone").select("token")), "token").groupBy("id", "blocked").agg(
        F.collect_list("token").alias("items")
    )
    several, _ = write_stage(
        rest.where(F.size("items") > 1).select(F.when(F.col("blocked"), F.array_append("items", F.lit(BLOCKED))).otherwise(F.col("items")).alias("items")),
        "address-baskets",
    )
    total = several.count()
    if total < min_examples:
        return single
    # Half an example less, so that rounding never asks for one more.
    model = FPGrowth(itemsCol="items", minSupport=(min_examples - 0.5) / total, minConfidence=min_confidence).fit(several)
    found = model.associationRules.where((F.col("consequent")[0] == BLOCKED) & (F.size("antecedent") > 1))
    combined = found.select(F.array_sort("antecedent").alias("tokens")).select(
        F.array_join("tokens", " ").alias("rule"), F.explode("tokens").alias("token"), F.size("tokens").alias("size")
    )
    return single.union(combined)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=SITE_RULES, url: str = "url") -> DataFrame:
    """The table with host, path, rule (the fixed rule that decided, or NULL) and verdict.

    `labelled` has an address column of the same name and blocked (boolean).
    """
    rules_by_token, _ = write_stage(mine_block_rules(with_host_and_path(labelled, url)), "address-rules")
    said = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    judged = with_host_and_path(pages, url).withColumn("rule", fixed_rule(rules))
    decided = F.try_element_at(said, F.col("rule"))
    if rules_by_token.isEmpty():
        return judged.withColumn("verdict", F.coalesce(decided, F.lit("allow")))
    open_ones = judged.where("rule IS NULL").select("host", "path").distinct()
    reached = open_ones.withColumn("token", F.explode(url_tokens())).join(
        sized(rules_by_token.withColumnRenamed("rule", "mined")), "token"
    )
    held = reached.groupBy("host", "path", "mined").agg(F.count("*").alias("n"), F.first("size").alias("size")).where("n = size")
    blocked, _ = write_stage(held.select("host", "path", F.lit("block").alias("mined")).distinct(), "blocked-addresses")
    joined = judged.drop("verdict").alias("page").join(sized(blocked).alias("found"), ["host", "path"], "left")
    return joined.select("page.*", F.coalesce(decided, "found.mined", F.lit("allow")).alias("verdict"))
