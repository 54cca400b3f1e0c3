"""Contact import and phone screening.

An import takes the staged batch (``import_phones``) into one campaign:

1. unless the campaign belongs to a test project, staged rows whose phone is
   already a contact of the campaign are dropped (exact text; NULL phones and
   repeats inside the batch stay);
2. every surviving row becomes a contact with a new id;
3. one load row records the batch;
4. every pair of a new contact and a surviving row with the same non-NULL
   phone becomes a respondent (k copies of a phone give k*k respondents), with
   its time zone resolved from the raw text and status QUEUE, or BLACK_LIST
   when the phone is blacklisted;
5. existing respondents of any campaign whose contact's phone is a surviving
   blacklisted phone are set to BLACK_LIST.

The plan is computed lazily as DataFrames; ``run_import`` validates the batch
first and then publishes all outputs together.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dialkit.functions.columns import contains_test
from dialkit.operators.lookups import TimeZoneResolver
from dialkit.operators.matching import TemplateMatcher, exact_listed
from dialkit.operators.ordinal import ordinal_within_groups
from dialkit.operators.publish import Publication
from dialkit.sources.stored import StoredTables
from dialkit.sources.tables import CAUSE_BLACK_LIST, CAUSE_QUEUE, DOP_FIELDS, SCHEMAS, Tables, conform


class ImportError_(Exception):
    """The batch cannot be imported (nothing left after deduplication)."""


class ImportInterrupted(RuntimeError):
    """Raised by the ``stop_after`` hook to simulate a stopped import."""


# ---------------------------------------------------------------- campaigns

def non_test_campaigns(t: Tables) -> DataFrame:
    """Per campaign, whether imports deduplicate against its contacts."""
    p = t.small("project").select(F.col("id").alias("project_id"), "shortname",
                                  F.lit(True).alias("_found"))
    out = t.dj.select(F.col("id").alias("dj_id"), "project_id").join(p, "project_id", "left")
    dedupe = (F.coalesce(F.col("_found"), F.lit(False)) & F.col("shortname").isNotNull()
              & ~F.coalesce(contains_test("shortname"), F.lit(True)))
    return out.select("dj_id", "project_id", "shortname", dedupe.alias("dedupe"))


def dedupe_applies(t: Tables, dj_id: int) -> bool:
    rows = non_test_campaigns(t).where(F.col("dj_id") == dj_id).select("dedupe").collect()
    return bool(rows and rows[0][0])


def campaign_phones(t: Tables, dj_id: int) -> DataFrame:
    """Distinct non-NULL phones of the campaign's contacts."""
    return (t.dj_record.where(F.col("dj_id") == F.lit(dj_id)).select("phone")
            .where(F.col("phone").isNotNull()).distinct())


def surviving_staged(t: Tables, dj_id: int, dedupe: bool | None = None) -> DataFrame:
    """Staged rows left after dropping phones the campaign already has."""
    staged = t.import_phones
    if dedupe is None:
        dedupe = dedupe_applies(t, dj_id)
    if not dedupe:
        return staged
    return staged.join(campaign_phones(t, dj_id), "phone", "left_anti").select(*staged.columns)


# ---------------------------------------------------------------- screening

def listed_phones(phones: DataFrame, t: Tables, phone: str = "phone") -> DataFrame:
    """``phones`` with ``exact``, ``templates_matched`` and ``listed`` flags."""
    m = TemplateMatcher(t.small("black_list_template"))
    out = m.add_count(exact_listed(phones, t.black_list, phone, "exact"), phone, "templates_matched")
    return out.withColumn("listed", F.col("exact") | (F.col("templates_matched") > 0))


def flagged_phones(t: Tables, survivors: DataFrame) -> DataFrame:
    """Distinct surviving staged phones on the blacklist or matching a template."""
    phones = survivors.select("phone").where(F.col("phone").isNotNull()).distinct()
    return listed_phones(phones, t).where("listed").select("phone")


def regex_blacklist_scan(t: Tables) -> DataFrame:
    m = TemplateMatcher(t.small("black_list_template"))
    return m.add_count(t.dj_record.select("id", "dj_id", "phone"), "phone", "templates_matched").where("templates_matched > 0")


def exact_blacklist_scan(t: Tables) -> DataFrame:
    listed = t.black_list.select("phone").where(F.col("phone").isNotNull()).distinct()
    return t.dj_record.select("id", "dj_id", "phone").join(listed, "phone", "left_semi") \
        .select("id", "dj_id", "phone")


def blacklist_hit_rate(t: Tables) -> DataFrame:
    flagged = listed_phones(t.dj_record.select("dj_id", "phone"), t)
    agg = flagged.groupBy("dj_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.sum(F.col("exact").cast("long")).alias("exact_hits"),
        F.sum((F.col("templates_matched") > 0).cast("long")).alias("template_hits"),
        F.sum(F.col("listed").cast("long")).alias("any_hits"))
    return agg.withColumn("rate", F.col("any_hits") / F.col("contacts"))


def respondents_of_listed_contacts(t: Tables) -> DataFrame:
    """Respondents whose contact's phone is blacklisted or matches a template."""
    contacts = listed_phones(t.dj_record.select(F.col("id").alias("dj_record_id"), "phone"), t)
    listed = contacts.where("listed").select("dj_record_id")
    return t.dj_record_ext.join(listed, "dj_record_id", "left_semi")


def apply_blacklist_all(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(changed rows, full updated respondent table).

    Every respondent whose contact's phone is listed gets status BLACK_LIST;
    the change report lists those whose stored status was not already it.
    """
    ext = t.dj_record_ext
    hits = respondents_of_listed_contacts(t).select("id").withColumn("_hit", F.lit(True))
    marked = ext.join(hits, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = marked.withColumn(
        "cause_codes_id", F.when(hit, F.lit(CAUSE_BLACK_LIST).cast("bigint")).otherwise(F.col("cause_codes_id"))
    ).select(*ext.columns)
    changes = (marked.where(hit & ~F.coalesce(F.col("cause_codes_id") == CAUSE_BLACK_LIST, F.lit(False)))
               .select("id", F.col("cause_codes_id").alias("cause_codes_id_before"),
                       F.lit(CAUSE_BLACK_LIST).cast("bigint").alias("cause_codes_id")))
    return changes, updated


# ---------------------------------------------------------------- time zones

def resolve_timezones(t: Tables) -> DataFrame:
    r = TimeZoneResolver(t.small("time_zone"))
    return t.import_phones.select("import_id", "timezone", r.zone_id("timezone").alias("timezone_id"))


def import_batch_profile(t: Tables, dj_id: int) -> DataFrame:
    """One-row quality profile of the staged batch before importing it."""
    r = TimeZoneResolver(t.small("time_zone"))
    staged = t.import_phones.select(
        "phone", (F.col("timezone").isNotNull() & r.is_fallback("timezone")).cast("long").alias("_fb"))
    per_phone = staged.groupBy("phone").agg(F.count(F.lit(1)).alias("n"), F.sum("_fb").alias("fb"))
    known = campaign_phones(t, dj_id).withColumn("_known", F.lit(True))
    per_phone = listed_phones(per_phone.join(known, "phone", "left"), t)
    nn = F.col("phone").isNotNull()
    n = F.col("n")
    return per_phone.agg(
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(~nn, n)), F.lit(0)).alias("null_phones"),
        F.count("phone").alias("distinct_phones"),
        F.coalesce(F.sum(F.when(nn & (n >= 2), n)), F.lit(0)).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.coalesce(F.col("_known"), F.lit(False)), n)), F.lit(0)).alias("known_rows"),
        F.coalesce(F.sum(F.when(F.col("exact"), n)), F.lit(0)).alias("blacklisted_rows"),
        F.coalesce(F.sum(F.when(F.col("templates_matched") > 0, n)), F.lit(0)).alias("template_rows"),
        F.coalesce(F.sum("fb"), F.lit(0)).alias("fallback_zone_rows"),
    ).select(*[F.col(c).cast("bigint") for c in (
        "rows", "null_phones", "distinct_phones", "repeated_rows", "known_rows",
        "blacklisted_rows", "template_rows", "fallback_zone_rows")])


# ---------------------------------------------------------------- import plan

@dataclass
class ImportPlan:
    """What an import adds and changes.

    New contacts are numbered, and for that stored once, only when ``contacts`` is asked for; ``respondents`` and
    ``flags`` need no ids.
    """

    t: Tables
    dj_id: int
    dedupe: bool
    survivors: DataFrame
    respondents_of: Callable[[DataFrame], DataFrame]
    flags: DataFrame
    load_id: int
    period: str

    @cached_property
    def contacts(self) -> DataFrame:
        return (self.survivors.select("import_id", "phone").join(assign_contact_ids(self.t, self.survivors), "import_id")
                .select("import_id", "id", F.lit(self.dj_id).cast("bigint").alias("dj_id"), "phone",
                        F.lit(True).alias("in_queue"), F.lit(self.period).alias("period")))

    @property
    def respondents(self) -> DataFrame:
        return self.respondents_of(self.survivors.select("import_id", "phone", F.lit(None).cast("bigint").alias("id")))


def _max_id(df: DataFrame) -> int:
    v = df.agg(F.max("id")).collect()[0][0]
    return int(v) if v is not None else 0


def next_load_id(t: Tables) -> int:
    try:
        return _max_id(t.dj_load) + 1
    except AnalysisException:
        return 1


def status_codes(t: Tables) -> dict[str, int]:
    """Ids of the statuses that an import sets, by name; the usual ones without a ``cause_codes`` table."""
    codes = {"QUEUE": CAUSE_QUEUE, "BLACK_LIST": CAUSE_BLACK_LIST}
    try:
        known = t.cause_codes
    except AnalysisException:
        return codes
    named = known.where(F.col("code_name").isin(*codes) & F.col("id").isNotNull())
    for name, low, high in named.groupBy("code_name").agg(F.min("id"), F.max("id")).collect():
        if low != high:
            raise ValueError(f"status {name} has several ids, {low} and {high} among them")
        codes[name] = low
    return codes


def assign_contact_ids(t: Tables, survivors: DataFrame) -> DataFrame:
    """New contact ids M+1, M+2, ... in import_id order, M the largest existing id.

    Numbering is partition-independent (see ``ordinal_within_groups``).
    """
    base = _max_id(t.dj_record)
    numbered = ordinal_within_groups(survivors.select("import_id"), [], [F.col("import_id").asc()],
                                     out="_n")
    return numbered.select("import_id", (F.lit(base) + F.col("_n")).cast("bigint").alias("id"))


def assign_respondent_ids(t: Tables, respondents: DataFrame) -> DataFrame:
    """New respondent ids after the largest existing one, in (contact, staged row) order."""
    base = _max_id(t.dj_record_ext)
    numbered = ordinal_within_groups(respondents, [], [F.col("contact_import_id").asc(),
                                                       F.col("import_id").asc()], out="_n")
    return numbered.withColumn("id", (F.lit(base) + F.col("_n")).cast("bigint")).drop("_n")


def plan_import(t: Tables, dj_id: int, as_of: dt.datetime, pair_by_row: bool = False,
                load_id: int | None = None) -> ImportPlan:
    dedupe = dedupe_applies(t, dj_id)
    survivors = surviving_staged(t, dj_id, dedupe)
    period = f"{as_of.month}_{as_of.year}"
    flagged = flagged_phones(t, survivors).withColumn("_flag", F.lit(True))
    tz = TimeZoneResolver(t.small("time_zone"))
    lid = next_load_id(t) if load_id is None else load_id
    codes = status_codes(t)
    status = F.when(F.coalesce(F.col("_flag"), F.lit(False)), F.lit(codes["BLACK_LIST"])) \
        .otherwise(F.lit(codes["QUEUE"])).cast("bigint")

    def respondents_of(contacts: DataFrame) -> DataFrame:
        made = contacts.select(F.col("import_id").alias("contact_import_id"), F.col("id").alias("dj_record_id"), "phone")
        rows = survivors.select("import_id", "phone", "timezone", *DOP_FIELDS)
        if pair_by_row:
            pairs = made.join(rows.drop("phone"), F.col("contact_import_id") == F.col("import_id"))
        else:
            pairs = made.where("phone is not null").join(rows.where("phone is not null"), "phone")
        return pairs.join(flagged, "phone", "left").select(
            "contact_import_id", "import_id", "dj_record_id",
            F.lit(False).alias("archive"), status.alias("cause_codes_id"),
            F.lit(as_of).cast("timestamp_ntz").alias("callafterdate"),
            F.lit(lid).cast("bigint").alias("load_id"),
            tz.zone_id("timezone").alias("timezone_id"),
            *DOP_FIELDS, F.lit(period).alias("period"))

    contact_phones = t.dj_record.select(F.col("id").alias("dj_record_id"), "phone") \
        .join(flagged.select("phone"), "phone", "left_semi")
    flags = (t.dj_record_ext.join(contact_phones, "dj_record_id", "left_semi")
             .select("id", "dj_record_id", F.col("cause_codes_id").alias("cause_codes_id_before"),
                     F.lit(codes["BLACK_LIST"]).cast("bigint").alias("cause_codes_id")))
    return ImportPlan(t, dj_id, dedupe, survivors, respondents_of, flags, lid, period)


# ---------------------------------------------------------------- running it

def _run_key(dj_id: int, overview: str, countload: int, as_of: dt.datetime, tables_dir: str) -> str:
    raw = f"{dj_id}|{overview}|{countload}|{as_of.isoformat()}|{tables_dir}"
    return hashlib.sha256(raw.encode("utf-8")).hexdigest()[:24]


def report_frame(t: Tables, lines: list[str]) -> DataFrame:
    return t.spark.createDataFrame([(i + 1, m) for i, m in enumerate(lines)], "step int, message string")


def run_import(t: Tables, dj_id: int, overview: str, countload: int, as_of: dt.datetime,
               out_root: str, stop_after: str | None = None) -> tuple[DataFrame, Publication]:
    """Validate, then publish the import's outputs together; return the report.

    Outputs, each a table under the published attempt: ``import_phones`` (the
    staging table after deduplication), ``dj_record`` and ``dj_record_ext``
    (the appended rows in those tables' schemas, with new ids, partitioned by
    load month), ``contact_ids`` (the new contact of each staged row), ``dj_load``
    (one row) and ``status_changes`` (existing respondents set to BLACK_LIST).
    ``tables_after`` gives the tables as the next import reads them.  Rerunning
    with the same parameters after a completed run writes nothing.
    """
    pub = Publication(t.spark, f"{out_root.rstrip('/')}/import-{_run_key(dj_id, overview, countload, as_of, t.tables_dir)}")
    done = pub.committed()
    if done is not None:
        return report_frame(t, done["report"]), pub
    plan = plan_import(t, dj_id, as_of)
    # The batch and its new contacts feed all five writes; keep them for the
    # run instead of recomputing the anti-join and the numbering each time.
    # Both are deterministic, so a lost cached block is recomputed identically.
    plan.survivors.persist()
    plan.contacts.persist()
    try:
        return _publish(t, plan, pub, dj_id, overview, countload, stop_after)
    finally:
        plan.contacts.unpersist()
        plan.survivors.unpersist()


def _publish(t: Tables, plan: ImportPlan, pub: Publication, dj_id: int, overview: str,
             countload: int, stop_after: str | None) -> tuple[DataFrame, Publication]:
    n = plan.survivors.count()
    if n == 0:
        raise ImportError_("Imported records not found")
    first = "Duplicates deleted" if plan.dedupe else "Test project"
    attempt = pub.new_attempt()

    def step(name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        attempt.write(name, df, partition_by)
        if stop_after == name:
            raise ImportInterrupted(f"stopped after writing {name}")

    step("import_phones", plan.survivors)
    step("dj_record", conform(plan.contacts, SCHEMAS["dj_record"]), ["period"])
    step("contact_ids", plan.contacts.select("import_id", F.col("id").alias("contact_id")))
    load = t.spark.createDataFrame([(plan.load_id, dj_id, overview, countload)],
                                   "id bigint, dj_id bigint, overview string, countload int")
    step("dj_load", load)
    step("dj_record_ext", conform(assign_respondent_ids(t, plan.respondents_of(plan.contacts)), SCHEMAS["dj_record_ext"]),
         ["period"])
    step("status_changes", plan.flags)
    lines = [first, f"Count records for import {n}", f"Inserted into dj_record  {n}",
             f"_dj_load_id = {plan.load_id}", "Black list scanned",
             "Black list with templates scanned", "Import ended"]
    attempt.commit({"report": lines})
    return report_frame(t, lines), pub


def tables_after(t: Tables, pub: Publication) -> Tables:
    """The tables with a published import in them: new rows added, changed statuses set.

    The import's rows are merged as the tables are read, so that an import writes in
    proportion to its batch and not to the tables.
    """
    load = pub.table("dj_load")
    try:
        load = t.dj_load.unionByName(load)
    except AnalysisException:
        pass  # the first import makes this table
    changes = pub.table("status_changes").select("id", F.col("cause_codes_id").alias("_new")).distinct()
    old = t.dj_record_ext.join(changes, "id", "left").withColumn(
        "cause_codes_id", F.coalesce("_new", "cause_codes_id")).drop("_new")
    return t.replacing(
        dj_load=load, import_phones=pub.table("import_phones"), dj_record=t.dj_record.unionByName(conform(pub.table("dj_record"), SCHEMAS["dj_record"])),
        dj_record_ext=old.unionByName(conform(pub.table("dj_record_ext"), SCHEMAS["dj_record_ext"])))


def import_batches(t: Tables, dj_id: int, batches: list[DataFrame], overview: str, countload: int,
                   as_of: dt.datetime, out_root: str) -> tuple[DataFrame, Tables]:
    """Import staged batches in turn, each on the tables that the one before left.

    Returns what became of every staged row, and the tables after the last batch.  The rows
    of a batch in which nothing survives have no contact, and the next batch still runs.
    """
    outcomes = []
    for number, staged in enumerate(batches, 1):
        before = t.replacing(import_phones=staged)
        row = staged.select("import_id", F.lit(number).alias("batch"))
        try:
            _, pub = run_import(before, dj_id, f"{overview}, batch {number}", countload, as_of, out_root)
        except ImportError_:
            outcomes.append(row.selectExpr(
                "*", *(f"cast(null as bigint) as {c}" for c in ("contact_id", "load_id", "respondents", "cause_codes_id"))))
            continue
        called = pub.table("dj_record_ext").groupBy(F.col("dj_record_id").alias("contact_id")).agg(
            F.count("id").alias("respondents"), F.max("cause_codes_id").alias("cause_codes_id"))
        load_id = pub.table("dj_load").first()["id"]
        made = pub.table("contact_ids").join(called, "contact_id", "left").select(
            "import_id", "contact_id", F.lit(load_id).cast("bigint").alias("load_id"),
            F.coalesce("respondents", F.lit(0)).cast("bigint").alias("respondents"), "cause_codes_id")
        outcomes.append(row.join(made, "import_id", "left"))
        t = tables_after(before, pub)
    return reduce(DataFrame.unionByName, outcomes), t


# ---------------------------------------------------------------- imports that later processes see

def stored_tables(t: Tables, store: StoredTables) -> Tables:
    """The tables with every import of the store in them.

    What imports added lies beside the tables and is read with them, in one scan each however many imports there were.
    """
    if not store.parts("imports"):
        return t
    changes = store.read("status_changes").groupBy("id").agg(F.max("cause_codes_id").alias("_new"))
    respondents = t.dj_record_ext.unionByName(store.read("dj_record_ext")).join(changes, "id", "left").withColumn(
        "cause_codes_id", F.coalesce("_new", "cause_codes_id"))
    load = store.read("dj_load")
    try:
        load = t.dj_load.unionByName(load)
    except AnalysisException:
        pass  # the first import makes this table
    return t.replacing(dj_load=load, dj_record=t.dj_record.unionByName(store.read("dj_record")), dj_record_ext=respondents)


def import_into(store: StoredTables, t: Tables, staged: DataFrame, dj_id: int, overview: str, countload: int,
                as_of: dt.datetime) -> bool:
    """Import a staged batch on top of the store's earlier imports; tell whether anything was left to import.

    The store takes the whole import or nothing, and an import repeated with the same parameters adds nothing.
    """
    before = stored_tables(t, store).replacing(import_phones=staged)
    try:
        _, pub = run_import(before, dj_id, overview, countload, as_of, f"{store.root}/imports")
    except ImportError_:
        return False
    if store.parts("imports") and store.read("imports").where(F.col("run") == pub.root).count():
        return True
    store.append(imports=t.spark.createDataFrame([(pub.root,)], "run string"),
                 status_changes=pub.table("status_changes").select("id", "cause_codes_id").distinct(),
                 **{name: conform(pub.table(name), SCHEMAS[name]) for name in ("dj_record", "dj_record_ext", "dj_load")})
    return True


def contact_base(t: Tables) -> DataFrame:
    """Contacts, their respondents and the blacklisted ones of these, per campaign and load month."""
    listed = F.col("cause_codes_id") == status_codes(t)["BLACK_LIST"]
    called = t.dj_record_ext.groupBy(F.col("dj_record_id").alias("id")).agg(
        F.count(F.lit(1)).alias("respondents"), F.count(F.when(listed, 1)).alias("blacklisted"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return t.dj_record.select("id", "dj_id", "period").join(called, "id", "left").groupBy("dj_id", "period").agg(
        F.count(F.lit(1)).alias("contacts"), total("respondents"), total("blacklisted"))


def smallest_test_campaign(t: Tables) -> int | None:
    """The first campaign of a project named as a test."""
    tests = t.small("project").where(contains_test("shortname")).select(F.col("id").alias("project_id"))
    return t.small("dj").join(tests, "project_id", "left_semi").agg(F.min("id")).first()[0]


def rows_added(pub: Publication) -> DataFrame:
    """Rows the published import added to each stored table."""
    spark = pub.spark
    frames = [pub.table(name).agg(F.count(F.lit(1)).alias("rows_added"))
              .select(F.lit(name).alias("table_name"), "rows_added")
              for name in ("dj_record", "dj_load", "dj_record_ext")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", F.col("rows_added").cast("bigint"))
