"""Tag landed files from their names with a table of rules.

A rule table has one row per rule: ``column_name`` (the tag), ``rule_order``
(the tag's position), ``method`` and, for resolve rules, ``match_key`` and
``label``. Two methods exist:

* ``date_from_filename``: the first ``YYYY-MM-DD`` run of the name;
* ``resolve_from_filename``: exactly one of the tag's match keys must occur in
  the name (case-sensitive substring) and the tag takes its label. No key is a
  ``no_match`` error, several keys are ``many_matches`` even when their labels
  agree.

Matching substrings is done as an equi-join, not a nested loop: each distinct
file name is expanded into its substrings of the lengths that rule keys have,
and those are joined to the keys. A name of length n yields at most n rows per
distinct key length, so the work grows with the names and the number of
distinct key lengths, never with names x rules.

Extra tags can follow the generated ones: an alias copies an earlier tag and a
constant sets a fixed value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.functions.tags import date_from_name

DATE_METHOD = "date_from_filename"
RESOLVE_METHOD = "resolve_from_filename"
KNOWN_METHODS = (DATE_METHOD, RESOLVE_METHOD)


@dataclass(frozen=True)
class TagColumn:
    """One generated tag: its column, the method producing it and its order."""

    name: str
    method: str
    order: int


@dataclass(frozen=True)
class AliasTag:
    """A tag that copies the value of an earlier tag."""

    name: str
    source: str


@dataclass(frozen=True)
class ConstantTag:
    """A tag with the same value for every file."""

    name: str
    value: str


def rule_plan(rules: DataFrame) -> tuple[list[TagColumn], list[int]]:
    """The generated tag columns in rule order, and the distinct match-key lengths.

    One small job reads one row per (column, method, order, key length), a
    configuration-sized result. An unknown method, or a column produced by two
    methods, is an error.
    """
    rows = (rules.select("column_name", "method", "rule_order",
                         F.when((F.col("method") == RESOLVE_METHOD) & (F.length("match_key") > 0),
                                F.length("match_key")).alias("key_length"))
            .distinct().collect())
    columns: dict[str, TagColumn] = {}
    lengths: set[int] = set()
    for r in rows:
        if r["method"] not in KNOWN_METHODS:
            raise ValueError(f"unknown tagging method {r['method']!r} for column {r['column_name']!r}")
        if r["column_name"] in columns and columns[r["column_name"]].method != r["method"]:
            raise ValueError(f"column {r['column_name']!r} has rules of two methods")
        prev = columns.get(r["column_name"])
        order = r["rule_order"] if prev is None else min(prev.order, r["rule_order"])
        columns[r["column_name"]] = TagColumn(r["column_name"], r["method"], order)
        if r["key_length"] is not None:
            lengths.add(r["key_length"])
    return sorted(columns.values(), key=lambda t: (t.order, t.name)), sorted(lengths)


def tag_columns(rules: DataFrame) -> list[TagColumn]:
    """The generated tag columns of a rule table, in rule order."""
    return rule_plan(rules)[0]


def _substrings(name: Column, lengths: list[int]) -> Column:
    """All distinct substrings of ``name`` whose length is one of ``lengths``."""
    def cut(n: int):
        return lambda i: name.substr(i, F.lit(n))

    parts = []
    for n in lengths:
        starts = F.sequence(F.lit(1), F.length(name) - F.lit(n - 1))
        parts.append(F.when(F.length(name) >= n, F.transform(starts, cut(n)))
                     .otherwise(F.array().cast("array<string>")))
    if not parts:
        return F.array().cast("array<string>")
    return F.array_distinct(F.flatten(F.array(*parts)))


def resolve_matches(names: DataFrame, rules: DataFrame, name_col: str = "file_name",
                    lengths: list[int] | None = None) -> DataFrame:
    """Per distinct name and resolve column: number of distinct keys found and a label.

    Returns ``name_col, column_name, matches, label``; names matching no key
    of a column have no row for it.
    """
    resolve = (rules.where((F.col("method") == RESOLVE_METHOD) & F.col("match_key").isNotNull()
                           & (F.length("match_key") > 0))
               .select("column_name", "match_key", "label"))
    if lengths is None:
        lengths = rule_plan(rules)[1]
    subs = (names.select(name_col).distinct()
            .select(name_col, F.explode(_substrings(F.col(name_col), lengths)).alias("_sub")))
    hits = subs.join(resolve, subs["_sub"] == resolve["match_key"])
    return (hits.groupBy(name_col, "column_name")
            .agg(F.count_distinct("match_key").alias("matches"), F.min("label").alias("label")))


def tag_names(names: DataFrame, rules: DataFrame, name_col: str = "file_name",
              extra: tuple[AliasTag | ConstantTag, ...] = ()) -> DataFrame:
    """Add tag columns and ``tag_error`` to a DataFrame with a file-name column.

    Tags come first in rule order, then ``extra`` tags in the given order. A
    failing tag is NULL; ``tag_error`` names the first failing tag in rule
    order (``no_date``, ``<column>:no_match`` or ``<column>:many_matches``) and
    is NULL when every tag resolves. An alias naming a tag not defined before
    it raises ``ValueError`` when the plan is built.
    """
    columns, lengths = rule_plan(rules)
    resolve_cols = [t.name for t in columns if t.method == RESOLVE_METHOD]
    name = F.col(name_col)

    out = names
    if resolve_cols:
        matched = resolve_matches(names, rules, name_col, lengths)
        pivot = matched.groupBy(name_col).agg(*[
            F.max(F.when(F.col("column_name") == c, F.struct("matches", "label"))).alias(f"_m_{c}")
            for c in resolve_cols
        ])
        out = out.join(pivot, name_col, "left")

    values: dict[str, Column] = {}
    errors: list[Column] = []
    for t in columns:
        if t.method == DATE_METHOD:
            values[t.name] = date_from_name(name)
            errors.append(F.when(values[t.name].isNull(), F.lit("no_date")))
        else:
            m = F.coalesce(F.col(f"_m_{t.name}.matches"), F.lit(0))
            values[t.name] = F.when(m == 1, F.col(f"_m_{t.name}.label"))
            errors.append(F.when(m == 0, F.lit(f"{t.name}:no_match"))
                          .when(m > 1, F.lit(f"{t.name}:many_matches")))
    for tag in extra:
        if isinstance(tag, AliasTag):
            if tag.source not in values:
                raise ValueError(f"alias {tag.name!r} names {tag.source!r}, which is not an earlier tag")
            values[tag.name] = values[tag.source]
        else:
            values[tag.name] = F.lit(tag.value)

    error = F.coalesce(*errors) if errors else F.lit(None).cast("string")
    keep = [c for c in names.columns if c not in values]
    return out.select(*[F.col(c) for c in keep], *[v.alias(k) for k, v in values.items()],
                      error.alias("tag_error"))
