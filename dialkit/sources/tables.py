"""Declared schemas and a lazy catalog over a folder of Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet``.  Reads project to the
declared columns and types, so column pruning and filter pushdown reach the
Parquet scan, and a file whose columns drift from the declaration fails
early instead of producing silently different results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_B = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_BOOL = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DOP_FIELDS = ("dop1", "dop2", "dop3", "dop4", "dop5")

SCHEMAS: dict[str, T.StructType] = {
    "project": _schema(("id", _B), ("shortname", _S)),
    "dj": _schema(("id", _B), ("app_id", _B), ("project_id", _B), ("archive", _BOOL)),
    "question": _schema(
        ("id", _B), ("name", _S), ("descr", _S), ("sort_order", _I),
        ("archive", _BOOL), ("modifydate", _TS),
    ),
    "app_question_staff": _schema(("app_id", _B), ("question_id", _B)),
    "question_answer_locale": _schema(("tag", _S), ("rus_text", _S)),
    "time_zone": _schema(("id", _B), ("code", _S), ("utc_offset", _S)),
    "black_list_template": _schema(("phone_template", _S)),
    "black_list": _schema(("phone", _S)),
    "dj_record": _schema(
        ("id", _B), ("dj_id", _B), ("phone", _S), ("in_queue", _BOOL), ("period", _S),
    ),
    "dj_record_ext": _schema(
        ("id", _B), ("dj_record_id", _B), ("archive", _BOOL), ("cause_codes_id", _B),
        ("callafterdate", _TS), ("load_id", _B), ("timezone_id", _B),
        *[(d, _S) for d in DOP_FIELDS], ("period", _S),
    ),
    "question_answer": _schema(
        ("dj_record_ext_id", _B), ("question_id", _B), ("answer", _S), ("createdate", _TS),
    ),
    "import_phones": _schema(
        ("import_id", _B), ("phone", _S), ("timezone", _S), *[(d, _S) for d in DOP_FIELDS],
    ),
    "dj_load": _schema(("id", _B), ("dj_id", _B), ("overview", _S), ("countload", _I)),
    "cause_codes": _schema(("id", _B), ("code_name", _S)),
    "log": _schema(("message", _S), ("comment", _S)),
}

# Dictionaries are promised not to grow with the fact tables.  They are
# broadcast only after a row count confirms they stay under this bound.
DICTIONARY_TABLES = (
    "project", "dj", "question", "app_question_staff", "question_answer_locale",
    "time_zone", "black_list_template", "cause_codes",
)
BROADCAST_ROW_LIMIT = 200_000

# Respondents with the campaign of their contact: derived from the tables below, and given only where it is stored.
RESPONDENT_CAMPAIGNS = "respondent_campaigns"
_RESPONDENT_SOURCES = {"dj_record", "dj_record_ext"}

# Call statuses stored in dj_record_ext.cause_codes_id.  An import looks its two up in cause_codes.
CAUSE_QUEUE = 1
CAUSE_BLACK_LIST = 2
CAUSE_DONE = 3
CAUSE_REFUSED = 4
CAUSE_NO_ANSWER = 5
CAUSE_CALLBACK = 6


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, casting where types differ."""
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"missing columns {missing}; found {sorted(have)}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if have[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


class Tables:
    """Lazy, cached access to the tables of one folder.

    ``tables.question_answer`` reads ``question_answer.parquet`` with its
    declared columns.  ``tables.small("question")`` returns the same table
    marked for broadcast after checking its row count; the dictionaries are
    all counted together in one job the first time one is asked for.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self._cache: dict[str, DataFrame] = {}
        self._small: dict[str, DataFrame] = {}
        self._sizes: dict[str, int] | None = None

    def replacing(self, **tables: DataFrame) -> Tables:
        """The same tables, but for those given."""
        out = Tables(self.spark, self.tables_dir)
        out._cache = self._cache | {n: conform(df, SCHEMAS[n]) if n in SCHEMAS else df for n, df in tables.items()}
        if _RESPONDENT_SOURCES & tables.keys() and RESPONDENT_CAMPAIGNS not in tables:
            out._cache.pop(RESPONDENT_CAMPAIGNS, None)  # no longer that of these respondents
        return out

    @property
    def respondent_campaigns(self) -> DataFrame:
        """The respondents whose contact exists, with its campaign ``dj_id``."""
        if RESPONDENT_CAMPAIGNS in self._cache:
            return self._cache[RESPONDENT_CAMPAIGNS]
        contacts = self.dj_record.select(F.col("id").alias("dj_record_id"), "dj_id")
        return self.dj_record_ext.join(contacts, "dj_record_id")

    def path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(self.path(name))
            schema = SCHEMAS.get(name)
            self._cache[name] = conform(df, schema) if schema is not None else df
        return self._cache[name]

    def small(self, name: str, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
        """The table hinted for broadcast if it holds at most ``limit`` rows."""
        if name not in self._small:
            if name in DICTIONARY_TABLES and limit == BROADCAST_ROW_LIMIT:
                n = self._dictionary_sizes().get(name)
                df = self.read(name)
                self._small[name] = F.broadcast(df) if n is not None and n <= limit else df
            else:
                self._small[name] = bounded_broadcast(self.read(name), limit)
        return self._small[name]

    def is_small(self, *names: str) -> bool:
        """True when every named dictionary passed the broadcast size check."""
        sizes = self._dictionary_sizes()
        return all(sizes.get(n, BROADCAST_ROW_LIMIT + 1) <= BROADCAST_ROW_LIMIT for n in names)

    def broadcast_derived(self, df: DataFrame, *names: str) -> DataFrame:
        """Hint ``df``, derived only from the named dictionaries, when they are all small."""
        return F.broadcast(df) if self.is_small(*names) else df

    def _dictionary_sizes(self) -> dict[str, int]:
        """Row counts (capped at the bound + 1) of all dictionaries, in one job."""
        if self._sizes is None:
            parts = []
            for name in DICTIONARY_TABLES:
                try:
                    df = self.read(name)
                except AnalysisException:
                    continue
                parts.append(df.limit(BROADCAST_ROW_LIMIT + 1).select(F.lit(name).alias("t")))
            sizes: dict[str, int] = {}
            if parts:
                union = parts[0]
                for p in parts[1:]:
                    union = union.unionAll(p)
                sizes = {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
                for p_name in DICTIONARY_TABLES:
                    if p_name in self._cache and p_name not in sizes:
                        sizes[p_name] = 0
            self._sizes = sizes
        return self._sizes

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    @cached_property
    def session_time_zone(self) -> str:
        return self.spark.conf.get("spark.sql.session.timeZone")


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast when a count proves it small, else leave it.

    Above the bound the join falls back to whatever Catalyst and adaptive
    execution choose (normally a shuffled sort-merge or hash join).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
