"""Reading exclusion rules, which people write by hand, into predicates."""

from __future__ import annotations

from pyspark.sql import DataFrame


def enabled_rules(rules: DataFrame) -> list[tuple[int, str]]:
    """(rule_id, pattern) of enabled exclusion rules, in rule order."""
    rows = rules.where("enabled").select("rule_id", "pattern").orderBy("rule_id").collect()
    return [(r["rule_id"], r["pattern"]) for r in rows]
