"""Dictionary lookups that keep row counts honest.

A plain join against a dictionary with a repeated key would multiply rows
silently.  These lookups aggregate the dictionary to one row per key with a
count first and fail, through ``raise_error``, only when a key that is
actually used has several rows.

Small dictionaries (a few dozen rows for labels, time zones and blacklist
templates) are turned into literal maps or literal patterns after a size
check, so the lookup is a per-row expression inside generated code with no
shuffle and no skew, whatever the distribution of the looked-up values.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialkit.functions.columns import tokens

# Largest dictionary turned into a literal expression.  Larger ones use a
# join plan instead.
LITERAL_LIMIT = 10_000


def collect_bounded(df: DataFrame, limit: int = LITERAL_LIMIT) -> list | None:
    """All rows of ``df`` when there are at most ``limit``, else ``None``."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def _literal_map(d: dict) -> Column:
    if not d:
        return F.create_map().cast("map<string,array<string>>")
    kv = []
    for k, v in d.items():
        kv += [F.lit(k), F.array(*[F.lit(x) for x in v]).cast("array<string>")]
    return F.create_map(*kv)


def _literal_id_map(d: dict) -> Column:
    if not d:
        return F.create_map().cast("map<string,array<bigint>>")
    kv = []
    for k, v in d.items():
        kv += [F.lit(k), F.array(*[F.lit(x).cast("bigint") for x in v])]
    return F.create_map(*kv)


# ---------------------------------------------------------------- labels

def answer_name(answer: Column, locale: DataFrame, *, label_col: str = "answer_name") -> tuple[DataFrame, Column]:
    """Plan pieces for the display name of a stored answer.

    Returns a dictionary DataFrame with one row per tag (``_ln_tag``,
    ``_ln_rows``, ``_ln_label``) to left-join on the answer, and the column
    that gives the name afterwards: the label, the tag itself when its row
    has a NULL label, NULL when no row has the tag, and an error when two
    rows carry a tag that is used.
    """
    agg = locale.groupBy(F.col("tag").alias("_ln_tag")).agg(
        F.count(F.lit(1)).alias("_ln_rows"),
        F.first("rus_text", ignorenulls=True).alias("_ln_label"),
    )
    name = (
        F.when(F.col("_ln_rows").isNull(), F.lit(None).cast("string"))
        .when(F.col("_ln_rows") > 1,
              F.raise_error(F.concat(F.lit("more than one question_answer_locale row for tag "),
                                     F.col("_ln_tag"))).cast("string"))
        .otherwise(F.coalesce(F.col("_ln_label"), F.col("_ln_tag")))
    ).alias(label_col)
    return agg, name


def with_answer_name(df: DataFrame, locale: DataFrame, answer_col: str = "answer",
                     label_col: str = "answer_name", limit: int = LITERAL_LIMIT) -> DataFrame:
    """``df`` with the display name of ``answer_col`` added (see ``answer_name``).

    A dictionary under ``limit`` rows becomes two literal maps (tag to row
    count, tag to label) and the name is a per-row expression; a larger one
    is aggregated per tag and left-joined.
    """
    rows = collect_bounded(locale.select("tag", "rus_text"), limit)
    if rows is None:
        agg, name = answer_name(F.col(answer_col), locale, label_col=label_col)
        joined = df.join(agg, F.col(answer_col) == F.col("_ln_tag"), "left")
        return joined.select(*[F.col(c) for c in df.columns], name)
    counts: dict[str, int] = defaultdict(int)
    labels: dict[str, str | None] = {}
    for r in rows:
        if r["tag"] is None:
            continue
        counts[r["tag"]] += 1
        if labels.get(r["tag"]) is None:
            labels[r["tag"]] = r["rus_text"]
    a = F.col(answer_col)
    if not counts:
        return df.withColumn(label_col, F.lit(None).cast("string"))
    n_map = F.create_map(*[x for k, v in counts.items() for x in (F.lit(k), F.lit(v))])
    l_map = F.create_map(*[x for k, v in labels.items()
                           for x in (F.lit(k), F.lit(v).cast("string"))])
    n = F.try_element_at(n_map, a)
    name = (F.when(n.isNull(), F.lit(None).cast("string"))
            .when(n > 1, F.raise_error(F.concat(
                F.lit("more than one question_answer_locale row for tag "), a)).cast("string"))
            .otherwise(F.coalesce(F.try_element_at(l_map, a), a)))
    return df.withColumn(label_col, name)


def tags_for_labels(locale: DataFrame, labels: list[str]) -> list[str]:
    """Resolve filter labels to tags: '' when absent, an error when two rows match."""
    rows = (
        locale.where(F.col("rus_text").isin(list(set(labels))))
        .groupBy("rus_text").agg(F.count(F.lit(1)).alias("n"), F.first("tag").alias("tag"))
        .collect()
    )
    found = {r["rus_text"]: (r["n"], r["tag"]) for r in rows}
    out = []
    for label in labels:
        n, tag = found.get(label, (0, None))
        if n > 1:
            raise ValueError(f"label {label!r} belongs to {n} question_answer_locale rows")
        out.append("" if tag is None else tag)
    return out


class LabelDictionary:
    """Translates ';'-separated answer codes into ', '-separated labels.

    Every locale row whose tag is one of the answer's tokens contributes its
    label (a token repeated in the answer counts once, two rows for a tag
    both count); NULL labels are dropped; labels are ordered by the first
    position of their tag, then by label.  With no label left the answer is
    returned as it is.
    """

    def __init__(self, locale: DataFrame, limit: int = LITERAL_LIMIT):
        self.locale = locale
        rows = collect_bounded(locale.select("tag", "rus_text"), limit)
        self._map = None
        if rows is not None:
            labels: dict[str, list[str]] = defaultdict(list)
            for r in rows:
                if r["tag"] is not None and r["rus_text"] is not None:
                    labels[r["tag"]].append(r["rus_text"])
            self._map = _literal_map({k: sorted(v) for k, v in labels.items()})

    @property
    def is_literal(self) -> bool:
        return self._map is not None

    def label_column(self, answer: str = "answer") -> Column:
        """Per-row translation; only available for a literal dictionary."""
        if self._map is None:
            raise ValueError("dictionary too large for a literal map; use translate_distinct")
        m = self._map
        labels = F.flatten(F.transform(
            F.array_distinct(tokens(answer)),
            lambda t: F.coalesce(F.try_element_at(m, t), F.array().cast("array<string>")),
        ))
        return F.when(F.size(labels) > 0, F.array_join(labels, ", ")).otherwise(F.col(answer))

    def translate(self, df: DataFrame, answer: str = "answer", out: str = "answer_label") -> DataFrame:
        """``df`` with ``out`` added, by expression or by the join plan."""
        if self.is_literal:
            return df.withColumn(out, self.label_column(answer))
        table = self.translate_distinct(df.select(answer).where(F.col(answer).isNotNull()).distinct(),
                                        answer, out)
        return df.join(table, answer, "left").withColumn(
            out, F.when(F.col(answer).isNotNull(), F.col(out)))

    def translate_distinct(self, answers: DataFrame, answer: str = "answer",
                           out: str = "answer_label") -> DataFrame:
        """Join plan over distinct answers, for dictionaries of any size."""
        exploded = answers.select(answer, F.posexplode(tokens(answer)).alias("pos", "tag"))
        first_pos = exploded.groupBy(answer, "tag").agg(F.min("pos").alias("pos"))
        hits = first_pos.join(self.locale.where(F.col("rus_text").isNotNull()), "tag")
        agg = hits.groupBy(answer).agg(
            F.expr("listagg(rus_text, ', ') WITHIN GROUP (ORDER BY pos, rus_text)").alias("_labels"))
        return (answers.join(agg, answer, "left")
                .select(answer, F.coalesce(F.col("_labels"), F.col(answer)).alias(out)))


# ------------------------------------------------------------ time zones

class TimeZoneResolver:
    """Resolves raw time-zone text against the ``time_zone`` dictionary.

    A value matches zones whose ``utc_offset`` or ``code`` equals it as exact
    text; NULL searches offset '3' or code 'MSK'.  No match falls back to the
    zone coded 'MSK'; two different matching zones raise.
    """

    DEFAULT_OFFSET = "3"
    DEFAULT_CODE = "MSK"

    def __init__(self, time_zone: DataFrame, limit: int = LITERAL_LIMIT):
        rows = collect_bounded(time_zone.select("id", "code", "utc_offset"), limit)
        if rows is None:
            raise ValueError("time_zone dictionary exceeds the literal bound")
        by_offset: dict[str, set] = defaultdict(set)
        by_code: dict[str, set] = defaultdict(set)
        for r in rows:
            if r["utc_offset"] is not None:
                by_offset[r["utc_offset"]].add(r["id"])
            if r["code"] is not None:
                by_code[r["code"]].add(r["id"])
        self._offsets = _literal_id_map({k: sorted(v) for k, v in by_offset.items()})
        self._codes = _literal_id_map({k: sorted(v) for k, v in by_code.items()})
        msk = sorted(by_code.get(self.DEFAULT_CODE, ()))
        self._fallback = F.lit(msk[0] if msk else None).cast("bigint")
        if len(msk) > 1:
            self._fallback = F.raise_error(F.lit(f"zones {msk} are all coded {self.DEFAULT_CODE}")).cast("bigint")

    def matches(self, tz: Column | str) -> Column:
        v = F.col(tz) if isinstance(tz, str) else tz
        empty = F.array().cast("array<bigint>")
        a = F.coalesce(F.try_element_at(self._offsets, F.coalesce(v, F.lit(self.DEFAULT_OFFSET))), empty)
        b = F.coalesce(F.try_element_at(self._codes, F.coalesce(v, F.lit(self.DEFAULT_CODE))), empty)
        return F.array_union(a, b)

    def zone_id(self, tz: Column | str) -> Column:
        m = self.matches(tz)
        v = F.col(tz) if isinstance(tz, str) else tz
        return (
            F.when(F.size(m) == 0, self._fallback)
            .when(F.size(m) == 1, m[0])
            .otherwise(F.raise_error(F.concat(
                F.lit("time zone text matches several zones: "),
                F.coalesce(v, F.lit("NULL")))).cast("bigint"))
        )

    def is_fallback(self, tz: Column | str) -> Column:
        return F.size(self.matches(tz)) == 0
