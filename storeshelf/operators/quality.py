"""Declarative data-quality checks.

Every check returns rows of (table_name, rule, column_name, failures, passed).
Failure units follow the usual data-test conventions:

  not_null         rows where the column is NULL
  unique           distinct non-NULL values that occur in more than one row
  accepted_values  distinct non-NULL values outside the allowed list
  relationships    non-NULL child rows whose value has no parent row

Checks over one table are folded into as few passes as possible: all not-NULL
and accepted-values counts of a table are one aggregation, each uniqueness
check is one grouped count, and each relationship is one anti-join against
the parent's distinct values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeshelf.functions.labels import FAT_LABELS


@dataclass
class Rule:
    """One declared test. `values` is the allowed list (as text) for accepted_values."""

    rule_id: int | None
    table: str
    column: str
    test: str
    values: list[str] | None = None
    parent_table: str | None = None
    parent_column: str | None = None


def _result(table: str, rule: str, column: str, failures: Column) -> list[Column]:
    f = failures.cast("bigint")
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"), f.alias("failures"), (f == 0).alias("passed")]


def _stack(agg: DataFrame, rows: list[tuple[str, str, str, str]]) -> DataFrame:
    """Turn one wide aggregate row into one result row per (table, rule, column, agg column)."""
    parts = [F.struct(F.lit(t).alias("table_name"), F.lit(r).alias("rule"),
                      F.lit(c).alias("column_name"), F.col(a).cast("bigint").alias("failures"))
             for t, r, c, a in rows]
    return (agg.select(F.explode(F.array(*parts)).alias("r"))
            .select("r.*").withColumn("passed", F.col("failures") == 0))


def not_null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One not_null result row per column, from a single aggregation."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__f{i}") for i, c in enumerate(columns)])
    return _stack(agg, [(table, "not_null", c, f"__f{i}") for i, c in enumerate(columns)])


def check_not_null(df: DataFrame, table: str, column: str) -> DataFrame:
    return not_null_counts(df, table, [column])


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-NULL values of `column` that occur in more than one row."""
    dup = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .where(F.col("count") > 1))
    return dup.agg(*_result(table, "unique", column, F.count(F.lit(1))))


def check_accepted_values(df: DataFrame, table: str, column: str, values: list) -> DataFrame:
    """Distinct non-NULL values outside `values`; NULL passes. Compared as text, exactly."""
    text = F.col(column).cast("string")
    return df.agg(*_result(table, "accepted_values", column,
                           F.count_distinct(F.when(~text.isin([str(v) for v in values]), text))))


def accepted_values_counts(df: DataFrame, table: str, checks: list[tuple[str, list]]) -> DataFrame:
    """Several accepted-values checks over one table in one aggregation."""
    aggs = []
    for i, (c, values) in enumerate(checks):
        text = F.col(c).cast("string")
        aggs.append(F.count_distinct(F.when(~text.isin([str(v) for v in values]), text)).alias(f"__a{i}"))
    agg = df.agg(*aggs)
    return _stack(agg, [(table, "accepted_values", c, f"__a{i}") for i, (c, _) in enumerate(checks)])


def check_relationships(child: DataFrame, table: str, column: str,
                        parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child rows (repeats counted) whose value matches no parent value exactly."""
    keys = parent.select(F.col(parent_column).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    orphans = (child.select(F.col(column).alias("__k")).where(F.col("__k").isNotNull())
               .join(keys, "__k", "left_anti"))
    return orphans.agg(*_result(table, "relationships", column, F.count(F.lit(1))))


def check_unique_grain(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Combinations of `columns` (all non-NULL) that occur more than once, and the extra rows."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    groups = df.where(cond).groupBy(*columns).count().where(F.col("count") > 1)
    agg = groups.agg(F.count(F.lit(1)).alias("failures"),
                     F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicate_rows"))
    return agg.select(F.lit(table).alias("table_name"), F.lit("unique_combination").alias("rule"),
                      F.lit(",".join(columns)).alias("column_name"),
                      F.col("failures").cast("bigint"), F.col("duplicate_rows").cast("bigint"),
                      (F.col("failures") == 0).alias("passed"))


def check_exact_domain(df: DataFrame, table: str, column: str, values: list[str]) -> DataFrame:
    """The set of distinct values (NULL counts as one) must equal `values`.

    Lists unexpected members (NULL shown as 'NULL') and absent expected values,
    both sorted; failures is the size of both lists together.
    """
    v = F.col("__v")
    distinct = df.select(F.col(column).alias("__v")).distinct()
    expected = F.array(*[F.lit(x) for x in values])
    unexpected_flag = v.isNull() | ~v.isin(values)
    agg = distinct.agg(
        F.array_sort(F.collect_list(F.when(unexpected_flag, F.coalesce(v, F.lit("NULL")))))
        .alias("unexpected"),
        F.collect_list(F.when(~unexpected_flag, v)).alias("__seen"))
    out = agg.select("unexpected", F.array_sort(F.array_except(expected, F.col("__seen"))).alias("absent"))
    failures = (F.size("unexpected") + F.size("absent")).cast("bigint")
    return out.select(F.lit(table).alias("table_name"), F.lit("exact_domain").alias("rule"),
                      F.lit(column).alias("column_name"), "unexpected", "absent",
                      failures.alias("failures"), (failures == 0).alias("passed"))


def check_forbidden_value(df: DataFrame, table: str, column: str, value) -> DataFrame:
    """Rows equal to a sentinel value (repeats counted); NULL and other values pass."""
    return df.agg(*_result(table, "forbidden_value", column,
                           F.count_if(F.col(column) == F.lit(value))))


def check_row_count(source: DataFrame, raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Row counts must agree across ingest and cleaning (three one-row counts)."""
    s = source.agg(F.count(F.lit(1)).alias("source_rows"))
    r = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    c = clean.agg(F.count(F.lit(1)).alias("clean_rows"))
    failures = (F.abs(F.col("raw_rows") - F.col("clean_rows"))
                + F.abs(F.col("source_rows") - F.col("raw_rows")))
    return (s.crossJoin(r).crossJoin(c)
            .select("source_rows", "raw_rows", "clean_rows", failures.alias("failures"),
                    (failures == 0).alias("passed")))


# ---- the gate after cleaning -------------------------------------------------------------

class QualityGateError(RuntimeError):
    """Raised when any post-cleaning check fails; names every failed check and keeps all result rows."""

    def __init__(self, failed: list[tuple[str, str, int]], rows: list):
        names = ", ".join(f"{rule}({col})={n}" for rule, col, n in failed)
        super().__init__(f"clean quality gate failed: {names}")
        self.failed, self.rows = failed, rows


def clean_quality_gate(raw: DataFrame, clean: DataFrame, table: str = "clean_sales") -> DataFrame:
    """The five post-cleaning checks as five result rows.

    exact_domain on item_fat_content (size of the symmetric difference with
    the canonical labels, NULL counting as a value), not_null on item_weight
    and outlet_size, forbidden_value 0 on item_visibility, and row_count.
    """
    domain = check_exact_domain(clean, table, "item_fat_content", FAT_LABELS).select(
        "table_name", "rule", "column_name", "failures", "passed")
    c = clean.agg(F.count_if(F.col("item_weight").isNull()).alias("w"),
                  F.count_if(F.col("outlet_size").isNull()).alias("s"),
                  F.count_if(F.col("item_visibility") == 0).alias("v"),
                  F.count(F.lit(1)).alias("n"))
    r = raw.agg(F.count(F.lit(1)).alias("rn"))
    both = c.crossJoin(r).withColumn("rc", F.abs(F.col("n") - F.col("rn")))
    rest = _stack(both, [(table, "not_null", "item_weight", "w"),
                         (table, "not_null", "outlet_size", "s"),
                         (table, "forbidden_value", "item_visibility", "v"),
                         (table, "row_count", "*", "rc")])
    return domain.unionByName(rest)


def gate_failure_rows(clean: DataFrame) -> DataFrame:
    """The cleaned rows that the gate's checks count, with the columns they fail on, for their senders to correct."""
    fails = {"item_fat_content": F.col("item_fat_content").isNull() | ~F.col("item_fat_content").isin(FAT_LABELS),
             "item_visibility": F.col("item_visibility") == 0,
             "item_weight": F.col("item_weight").isNull(),
             "outlet_size": F.col("outlet_size").isNull()}
    failed = F.array_compact(F.array(*[F.when(wrong, F.lit(c)) for c, wrong in fails.items()]))
    return clean.select("source_file", "outlet_identifier", "item_identifier", "item_type", "item_fat_content",
                        failed.alias("failed_columns")).where(F.size("failed_columns") > 0)


def enforce_gate(report: DataFrame) -> list:
    """Collect the (five-row) gate report and raise QualityGateError naming every failure."""
    rows = report.collect()
    failed = [(r["rule"], r["column_name"], r["failures"]) for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError(failed, rows)
    return rows


# ---- the declared test suite of the star schema ------------------------------------------

def rules_from_catalog(catalog: DataFrame) -> list[Rule]:
    """Read the rule catalog (a small, fixed control table) into Rule objects."""
    out = []
    for r in catalog.orderBy("rule_id").collect():
        out.append(Rule(r["rule_id"], r["model_name"], r["column_name"], r["test_name"],
                        list(r["accepted_values"]) if r["accepted_values"] is not None else None,
                        r["parent_model"], r["parent_column"]))
    return out


KNOWN_TESTS = ("not_null", "unique", "accepted_values", "relationships")


def run_rules(relations: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Evaluate `rules` over `relations`; one row per rule: (rule_id, failures).

    not_null and accepted_values rules of one relation share one aggregation;
    each unique rule is one grouped count; each relationship one anti-join.
    """
    unknown = sorted({str(r.test) for r in rules if r.test not in KNOWN_TESTS})
    if unknown:
        raise ValueError(f"unknown tests: {', '.join(unknown)}")
    spark = next(iter(relations.values())).sparkSession
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table, []).append(rule)
    for table, trs in by_table.items():
        df = relations[table]
        aggs = []
        ids = []
        for rule in trs:
            c = F.col(rule.column)
            if rule.test == "not_null":
                aggs.append(F.count_if(c.isNull()).alias(f"__r{rule.rule_id}"))
            elif rule.test == "accepted_values":
                text = c.cast("string")
                aggs.append(F.count_distinct(F.when(~text.isin(rule.values or []), text))
                            .alias(f"__r{rule.rule_id}"))
            else:
                continue
            ids.append(rule.rule_id)
        if aggs:
            wide = df.agg(*aggs)
            parts.append(wide.select(F.explode(F.array(*[
                F.struct(F.lit(i).cast("bigint").alias("rule_id"),
                         F.col(f"__r{i}").cast("bigint").alias("failures")) for i in ids]))
                .alias("r")).select("r.*"))
        for rule in trs:
            if rule.test == "unique":
                res = check_unique(df, table, rule.column)
            elif rule.test == "relationships":
                res = check_relationships(df, table, rule.column,
                                          relations[rule.parent_table], rule.parent_column)
            else:
                continue
            parts.append(res.select(F.lit(rule.rule_id).cast("bigint").alias("rule_id"), "failures"))
    if not parts:
        return spark.createDataFrame([], "rule_id bigint, failures bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_test_suite(relations: dict[str, DataFrame], catalog: DataFrame) -> DataFrame:
    """One row per catalog rule with its failure count and pass flag."""
    rules = rules_from_catalog(catalog)
    counts = run_rules(relations, rules)
    return (catalog.select("rule_id", "model_name", "column_name", "test_name")
            .join(counts, "rule_id", "left")
            .select("rule_id", "model_name", "column_name", "test_name",
                    F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
                    (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"))
            .orderBy("rule_id"))
